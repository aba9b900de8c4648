SELECT count(*)::BIGINT AS n FROM people WHERE age = 28
