WITH edge_lines AS (
  SELECT line_no, regexp_extract_all(regexp_replace(line, '\s+$', ''), '[^ \t]+') AS f
  FROM link_lines
  WHERE regexp_replace(line, '\s+$', '') <> '' AND NOT starts_with(regexp_replace(line, '\s+$', ''), '#')
),
edges AS (SELECT line_no, CAST(f[1] AS BIGINT) AS src, CAST(f[2] AS BIGINT) AS dst, 1 AS attr FROM edge_lines),
titles AS (
  SELECT CAST(f[1] AS BIGINT) AS id, array_to_string(f[2:], ' ') AS title
  FROM (SELECT regexp_extract_all(regexp_replace(line, '\s+$', ''), '[^ \t]+') AS f FROM title_lines)
),
verts AS (SELECT src AS id FROM edges UNION SELECT dst FROM edges)
SELECT v.id, coalesce(t.title, 'xxxx') AS title FROM verts v LEFT JOIN titles t ON v.id = t.id
