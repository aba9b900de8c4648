WITH kept AS (
  SELECT *, [(Age - 45.0)^2 + (Cholesterol - 230.0)^2 + (RestingBP - 125.0)^2 + (FastingBS - 0.0)^2,
             (Age - 60.0)^2 + (Cholesterol - 270.0)^2 + (RestingBP - 145.0)^2 + (FastingBS - 1.0)^2,
             (Age - 55.0)^2 + (Cholesterol - 0.0)^2 + (RestingBP - 135.0)^2 + (FastingBS - 0.0)^2] AS d
  FROM heart_records
  WHERE Age IS NOT NULL AND Cholesterol IS NOT NULL AND RestingBP IS NOT NULL AND FastingBS IS NOT NULL
),
assigned AS (
  SELECT *, CAST(CASE WHEN d[1] <= d[2] AND d[1] <= d[3] THEN 1 WHEN d[2] <= d[3] THEN 2 ELSE 3 END AS INTEGER) AS cluster_id
  FROM kept
),
centres AS (SELECT * FROM (VALUES (1, 45.0, 230.0, 125.0, 0.0), (2, 60.0, 270.0, 145.0, 1.0), (3, 55.0, 0.0, 135.0, 0.0)) t(cid, a, c, r, f)),
spread AS (SELECT cluster_id AS cid, avg(sqrt(d[cluster_id])) AS s FROM assigned GROUP BY cluster_id),
ratios AS (
  SELECT i.cid, max((i.s + j.s) / sqrt((ci.a - cj.a)^2 + (ci.c - cj.c)^2 + (ci.r - cj.r)^2 + (ci.f - cj.f)^2)) AS worst
  FROM spread i JOIN spread j ON i.cid <> j.cid
  JOIN centres ci ON ci.cid = i.cid JOIN centres cj ON cj.cid = j.cid
  GROUP BY i.cid
)
SELECT (SELECT avg(d[cluster_id]) FROM assigned) AS average_distance,
       CASE WHEN (SELECT count(*) FROM spread) >= 2 THEN (SELECT avg(worst) FROM ratios) END AS davies_bouldin
