SELECT to_timestamp(epoch_us(received_at) // 5000000 * 5) AS batch_start, post_id, received_at FROM posts WHERE regexp_matches(lower(text), '(^|[^\p{L}\p{Nd}_])(blood|plasma|#blood|#bloodrequired|#bloodmatters|#blooddrive|#donateblood|#needblood)($|[^\p{L}\p{Nd}_])')
