SELECT r.src, r.dst, r.attr, s.name AS src_name, s.age AS src_age, d.name AS dst_name, d.age AS dst_age
FROM relations r
LEFT JOIN people s ON r.src = s.person_id
LEFT JOIN people d ON r.dst = d.person_id
