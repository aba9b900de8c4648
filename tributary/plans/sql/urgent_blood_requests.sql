SELECT date_trunc('second', received_at) AS batch_start, post_id, "user".id AS id,
       strftime(created_at, '%a %b %d %H:%M:%S UTC %Y') AS date, "user".name AS "user", text,
       "user".location AS location, retweet, list_filter(string_split(text, ' '), lambda x: starts_with(x, '#')) AS hashtags
FROM posts
WHERE regexp_matches(lower(text), '(^|[^\p{L}\p{Nd}_])(blood|plasma|#blood|#bloodrequired|#bloodmatters|#blooddrive|#donateblood|#needblood)($|[^\p{L}\p{Nd}_])') AND (contains(text, 'urgent') OR contains(text, 'need') OR contains(text, 'emergency') OR contains(text, 'required'))
QUALIFY row_number() OVER (PARTITION BY date_trunc('second', received_at), text ORDER BY created_at, "user".id NULLS LAST, post_id) = 1
