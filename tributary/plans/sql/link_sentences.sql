SELECT r.src, r.dst, s.name || ' is linked to ' || d.name AS sentence
FROM relations r
LEFT JOIN people s ON r.src = s.person_id
LEFT JOIN people d ON r.dst = d.person_id
