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
)
SELECT patient_id, cluster_id, d AS distances FROM assigned
