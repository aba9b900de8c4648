WITH links AS (SELECT DISTINCT src, dst FROM relations WHERE src != dst),
pairs AS (
  SELECT a.src AS id, b.dst AS suggested_id, count(*)::BIGINT AS shared
  FROM links a JOIN links b ON a.dst = b.src
  WHERE a.src != b.dst AND NOT EXISTS (SELECT 1 FROM links k WHERE k.src = a.src AND k.dst = b.dst)
  GROUP BY ALL),
placed AS (
  SELECT id, row_number() OVER (PARTITION BY id ORDER BY shared DESC, suggested_id)::INT AS position, suggested_id, shared
  FROM pairs)
SELECT * FROM placed WHERE position <= 5
