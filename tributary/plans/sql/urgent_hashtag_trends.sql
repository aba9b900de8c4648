WITH once AS (
  SELECT post_id, created_at, text FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at, created_at, text) = 1),
tags AS (
  SELECT time_bucket(INTERVAL 5 MINUTES, created_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS start,
         unnest(list_distinct(list_filter(string_split(text, ' '), lambda x: starts_with(x, '#')))) AS hashtag
  FROM once
  WHERE regexp_matches(lower(text), '(^|[^\p{L}\p{Nd}_])(blood|plasma|#blood|#bloodrequired|#bloodmatters|#blooddrive|#donateblood|#needblood)($|[^\p{L}\p{Nd}_])') AND (contains(text, 'urgent') OR contains(text, 'need') OR contains(text, 'emergency') OR contains(text, 'required'))),
counts AS (SELECT start, hashtag, count(*) AS posts FROM tags GROUP BY start, hashtag)
SELECT c.start AS window_start, c.start + INTERVAL 5 MINUTES AS window_end, CAST(row_number() OVER best AS INTEGER) AS position,
       c.hashtag, c.posts, c.posts - coalesce(b.posts, 0) AS change
FROM counts c LEFT JOIN counts b ON b.hashtag = c.hashtag AND b.start = c.start - INTERVAL 5 MINUTES
WINDOW best AS (PARTITION BY c.start ORDER BY c.posts DESC, c.hashtag)
QUALIFY row_number() OVER best <= 10
