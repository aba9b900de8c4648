WITH edge_lines AS (
  SELECT line_no, regexp_extract_all(regexp_replace(line, '\s+$', ''), '[^ \t]+') AS f
  FROM link_lines
  WHERE regexp_replace(line, '\s+$', '') <> '' AND NOT starts_with(regexp_replace(line, '\s+$', ''), '#')
),
edges AS (SELECT line_no, CAST(f[1] AS BIGINT) AS src, CAST(f[2] AS BIGINT) AS dst, 1 AS attr FROM edge_lines)
SELECT line_no, src, dst, attr FROM edges
