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
deg AS (SELECT dst AS id, count(*) AS in_degree FROM edges GROUP BY dst)
SELECT CAST(row_number() OVER (ORDER BY d.in_degree DESC, d.id) AS INTEGER) AS position, d.id, coalesce(t.title, 'xxxx') AS title, d.in_degree::BIGINT AS in_degree
FROM deg d LEFT JOIN titles t ON d.id = t.id
ORDER BY d.in_degree DESC, d.id LIMIT 10
