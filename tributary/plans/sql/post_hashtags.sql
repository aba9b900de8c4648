SELECT post_id, received_at, list_filter(string_split(text, ' '), lambda x: starts_with(x, '#')) AS hashtags FROM posts
