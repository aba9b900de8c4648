WITH scored AS (
  SELECT HeartDisease = 1 AS label,
         (Age - 50) / 10.0 + (Cholesterol - 200) / 100.0 + FastingBS - 0.5 AS score
  FROM heart_records
  WHERE Age IS NOT NULL AND Cholesterol IS NOT NULL AND RestingBP IS NOT NULL AND FastingBS IS NOT NULL
    AND HeartDisease IS NOT NULL
),
c AS (SELECT count(*) FILTER (WHERE label AND score > 0)::DOUBLE AS tp, count(*) FILTER (WHERE NOT label AND score > 0)::DOUBLE AS fp,
              count(*) FILTER (WHERE NOT label AND score <= 0)::DOUBLE AS tn, count(*) FILTER (WHERE label AND score <= 0)::DOUBLE AS fn FROM scored),
r AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS pp, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS pr FROM c)
SELECT CASE WHEN tp + fp + tn + fn > 0 THEN (tp + tn) / (tp + fp + tn + fn) END AS accuracy,
       CASE WHEN pp + pr > 0 THEN 2 * pp * pr / (pp + pr) END AS f1,
       pp AS positive_precision, pr AS positive_recall,
       CASE WHEN tn + fn > 0 THEN tn / (tn + fn) END AS negative_precision,
       CASE WHEN tn + fp > 0 THEN tn / (tn + fp) END AS negative_recall
FROM r
