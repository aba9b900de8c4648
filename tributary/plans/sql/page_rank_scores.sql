WITH RECURSIVE edge_lines AS (
  SELECT line_no, regexp_extract_all(regexp_replace(line, '\s+$', ''), '[^ \t]+') AS f
  FROM link_lines
  WHERE regexp_replace(line, '\s+$', '') <> '' AND NOT starts_with(regexp_replace(line, '\s+$', ''), '#')
),
edges AS (SELECT line_no, CAST(f[1] AS BIGINT) AS src, CAST(f[2] AS BIGINT) AS dst, 1 AS attr FROM edge_lines),
verts AS (SELECT src AS id FROM edges UNION SELECT dst FROM edges),
out_deg AS (SELECT src, count(*) AS n FROM edges GROUP BY src),
weights AS (
  SELECT e.src, e.dst, count(*)::DOUBLE / o.n AS w
  FROM edges e JOIN out_deg o ON e.src = o.src GROUP BY e.src, e.dst, o.n
),
steps(step, id, delta) AS (
  SELECT 0, id, 0.15::DOUBLE FROM verts
  UNION ALL
  SELECT s.step + 1, w.dst, 0.85 * sum(s.delta * w.w)
  FROM steps s JOIN weights w ON s.id = w.src
  WHERE s.delta > 0.0001
  GROUP BY s.step, w.dst
),
raw AS (SELECT id, sum(delta) AS r FROM steps GROUP BY id),
ranks AS (SELECT id, r * (SELECT count(*) FROM raw) / (SELECT sum(r) FROM raw) AS rank FROM raw)
SELECT id, rank FROM ranks
