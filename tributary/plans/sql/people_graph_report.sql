SELECT (SELECT count(DISTINCT dst) FROM relations)::BIGINT AS in_degree_rows,
       (SELECT count(*) FROM people WHERE age = 28)::BIGINT AS aged_28,
       (SELECT count(*) FROM relations WHERE src > dst)::BIGINT AS descending_edges,
       (SELECT count(*) FROM relations)::BIGINT AS triplets
