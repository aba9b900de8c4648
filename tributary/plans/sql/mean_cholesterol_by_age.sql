SELECT Age, count(*)::BIGINT AS rows, avg(Cholesterol) AS mean_cholesterol FROM heart_records GROUP BY Age
