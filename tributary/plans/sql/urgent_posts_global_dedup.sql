SELECT text, post_id, "user".id AS id, created_at FROM posts
WHERE regexp_matches(lower(text), '(^|[^\p{L}\p{Nd}_])(blood|plasma|#blood|#bloodrequired|#bloodmatters|#blooddrive|#donateblood|#needblood)($|[^\p{L}\p{Nd}_])') AND (contains(text, 'urgent') OR contains(text, 'need') OR contains(text, 'emergency') OR contains(text, 'required'))
QUALIFY row_number() OVER (PARTITION BY text ORDER BY created_at, "user".id NULLS LAST, post_id, received_at) = 1
