WITH RECURSIVE target AS (
  SELECT dst AS id FROM relations GROUP BY dst ORDER BY count(*) DESC, dst LIMIT 1),
chain(id, steps) AS (
  SELECT id, 0 FROM target
  UNION
  SELECT src, steps + 1 FROM chain JOIN relations ON dst = id WHERE steps < 60)
SELECT id, min(steps)::INT AS steps
FROM (SELECT person_id AS id FROM people UNION SELECT src FROM relations UNION SELECT dst FROM relations)
LEFT JOIN chain USING (id) GROUP BY id
