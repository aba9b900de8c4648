WITH tags AS (
  SELECT epoch_us(created_at) // 5000000 * 5 AS s, unnest(list_filter(string_split(text, ' '), lambda x: starts_with(x, '#'))) AS hashtag
  FROM posts
),
win AS (SELECT s - 5 * k AS start_s, hashtag FROM tags, (SELECT unnest([0, 1]) AS k))
SELECT to_timestamp(start_s) AS window_start, to_timestamp(start_s + 10) AS window_end, hashtag, count(*)::BIGINT AS count
FROM win GROUP BY start_s, hashtag
