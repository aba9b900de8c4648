SELECT text, post_id, created_at FROM posts
QUALIFY row_number() OVER (PARTITION BY text ORDER BY created_at, post_id, received_at) = 1
