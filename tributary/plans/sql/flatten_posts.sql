SELECT post_id, received_at, created_at, "user".id AS id, strftime(created_at, '%a %b %d %H:%M:%S UTC %Y') AS date, "user".name AS "user", text,
       "user".location AS location, retweet, list_filter(string_split(text, ' '), lambda x: starts_with(x, '#')) AS hashtags
FROM posts
