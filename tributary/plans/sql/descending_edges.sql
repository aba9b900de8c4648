SELECT count(*)::BIGINT AS n FROM relations WHERE src > dst
