SELECT src AS id, count(*)::BIGINT AS out_degree FROM relations GROUP BY src
