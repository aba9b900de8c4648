WITH train AS (
  SELECT Age::DOUBLE AS Age, Cholesterol::DOUBLE AS Cholesterol, RestingBP::DOUBLE AS RestingBP, FastingBS::DOUBLE AS FastingBS
  FROM heart_records
  WHERE Age IS NOT NULL AND Cholesterol IS NOT NULL AND RestingBP IS NOT NULL AND FastingBS IS NOT NULL AND HeartDisease IS NOT NULL
    AND ('0x' || substr(md5('42:' || CAST(patient_id AS VARCHAR)), 1, 8))::UBIGINT >= 0.2 * 4294967296),
asked AS (
  SELECT age::DOUBLE AS Age, cholesterol::DOUBLE AS Cholesterol, restingBP::DOUBLE AS RestingBP, fastingBS::DOUBLE AS FastingBS
  FROM scoring_requests),
t AS (SELECT * FROM train UNPIVOT INCLUDE NULLS (v FOR feature IN (Age, Cholesterol, RestingBP, FastingBS))),
r AS (SELECT * FROM asked UNPIVOT INCLUDE NULLS (v FOR feature IN (Age, Cholesterol, RestingBP, FastingBS))),
sums AS (
  SELECT f.feature, (SELECT count(v) FROM t WHERE t.feature = f.feature) AS train_values,
         (SELECT count(v) FROM r WHERE r.feature = f.feature) AS request_values,
         (SELECT count(*) - count(v) FROM r WHERE r.feature = f.feature) AS request_nulls,
         (SELECT avg(v) FROM t WHERE t.feature = f.feature) AS train_mean, (SELECT avg(v) FROM r WHERE r.feature = f.feature) AS request_mean
  FROM (VALUES ('Age'), ('Cholesterol'), ('RestingBP'), ('FastingBS')) f(feature)),
steps AS (
  SELECT feature, v, sum(sum(side)) OVER up AS cum_t, sum(sum(1 - side)) OVER up AS cum_r
  FROM (SELECT feature, v, 1 AS side FROM t UNION ALL SELECT feature, v, 0 FROM r) WHERE v IS NOT NULL GROUP BY feature, v
  WINDOW up AS (PARTITION BY feature ORDER BY v))
SELECT s.*, (SELECT max(abs(cum_t / train_values - cum_r / request_values)) FROM steps
             WHERE steps.feature = s.feature AND train_values > 0 AND request_values > 0) AS drift
FROM sums s
