SELECT dst AS id, count(*)::BIGINT AS in_degree FROM relations GROUP BY dst
