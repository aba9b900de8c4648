WITH counted AS (
  SELECT post_id, "user".id AS user_id, created_at, text
  FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at) = 1),
breaks AS (
  SELECT *, created_at - lag(created_at) OVER author <= INTERVAL 5 MINUTES AS goes_on
  FROM counted WHERE user_id IS NOT NULL
  WINDOW author AS (PARTITION BY user_id ORDER BY created_at, post_id)),
numbered AS (
  SELECT *, count(*) FILTER (goes_on IS NOT TRUE) OVER (PARTITION BY user_id ORDER BY created_at, post_id ROWS UNBOUNDED PRECEDING) AS session
  FROM breaks)
SELECT user_id, min(created_at) AS session_start, max(created_at) AS session_end,
       count(*) AS posts, count(DISTINCT text) AS texts
FROM numbered GROUP BY user_id, session
