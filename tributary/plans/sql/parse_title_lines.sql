WITH titles AS (
  SELECT CAST(f[1] AS BIGINT) AS id, array_to_string(f[2:], ' ') AS title
  FROM (SELECT regexp_extract_all(regexp_replace(line, '\s+$', ''), '[^ \t]+') AS f FROM title_lines)
)
SELECT id, title FROM titles
