SELECT post_id, created_at, received_at, text, retweet, "user", context_annotations FROM posts
