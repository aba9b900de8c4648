WITH scored AS (
  SELECT HeartDisease = 1 AS label,
         (Age - 50) / 10.0 + (Cholesterol - 200) / 100.0 + FastingBS - 0.5 AS score
  FROM heart_records
  WHERE Age IS NOT NULL AND Cholesterol IS NOT NULL AND RestingBP IS NOT NULL AND FastingBS IS NOT NULL
    AND HeartDisease IS NOT NULL
),
prob AS (SELECT label, least(greatest(1.0 / (1.0 + exp(-score)), 1e-15), 1 - 1e-15) AS p FROM scored),
agg AS (SELECT avg(-log2(CASE WHEN label THEN p ELSE 1 - p END)) AS log_loss, avg(label::INTEGER::DOUBLE) AS q FROM prob)
SELECT log_loss,
       CASE WHEN q > 0 AND q < 1 THEN 1 - log_loss / (-(q * log2(q) + (1 - q) * log2(1 - q))) END AS log_loss_reduction
FROM agg
