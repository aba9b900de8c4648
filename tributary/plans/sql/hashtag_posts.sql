SELECT post_id, received_at, text FROM posts WHERE regexp_matches(lower(text), '(^|[^\p{L}\p{Nd}_])#france($|[^\p{L}\p{Nd}_])')
