SELECT date, count(*)::BIGINT AS sales_count FROM product_sales GROUP BY date
