WITH scored AS (
  SELECT HeartDisease = 1 AS label,
         (Age - 50) / 10.0 + (Cholesterol - 200) / 100.0 + FastingBS - 0.5 AS score
  FROM heart_records
  WHERE Age IS NOT NULL AND Cholesterol IS NOT NULL AND RestingBP IS NOT NULL AND FastingBS IS NOT NULL
    AND HeartDisease IS NOT NULL
),
by_score AS (SELECT score, count(*) FILTER (WHERE label) AS pos, count(*) FILTER (WHERE NOT label) AS neg FROM scored GROUP BY score),
cum AS (SELECT *, sum(pos) OVER (ORDER BY score DESC)::DOUBLE AS tp, sum(neg) OVER (ORDER BY score DESC)::DOUBLE AS fp FROM by_score),
pts AS (SELECT *, tp / (tp + fp) AS prec, tp - pos AS tp0, fp - neg AS fp0 FROM cum),
areas AS (SELECT sum(neg * (tp + tp0) / 2.0) AS roc,
                 sum(pos * (prec + CASE WHEN tp0 + fp0 > 0 THEN tp0 / (tp0 + fp0) ELSE prec END) / 2.0) AS pr,
                 sum(pos)::DOUBLE AS p, sum(neg)::DOUBLE AS n FROM pts)
SELECT CASE WHEN p > 0 AND n > 0 THEN roc / (p * n) END AS auc_roc, CASE WHEN p > 0 AND n > 0 THEN pr / p END AS auc_pr FROM areas
