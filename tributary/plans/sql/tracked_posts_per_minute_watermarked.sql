WITH keyed AS (
  SELECT created_at, date_trunc('second', received_at) AS sec, regexp_matches(lower(text), '(^|[^\p{L}\p{Nd}_])(blood|plasma|#blood|#bloodrequired|#bloodmatters|#blooddrive|#donateblood|#needblood)($|[^\p{L}\p{Nd}_])') AS tracked FROM posts
),
per_second AS (SELECT sec, max(created_at) AS latest FROM keyed GROUP BY sec),
marks AS (
  SELECT sec, max(latest) OVER (ORDER BY sec ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 10 MINUTE AS watermark
  FROM per_second
)
SELECT time_bucket(INTERVAL 1 MINUTE, k.created_at) AS window_start,
       time_bucket(INTERVAL 1 MINUTE, k.created_at) + INTERVAL 1 MINUTE AS window_end, count(*)::BIGINT AS posts
FROM keyed k JOIN marks m ON k.sec = m.sec
WHERE k.tracked AND (m.watermark IS NULL OR k.created_at >= m.watermark)
GROUP BY 1, 2
