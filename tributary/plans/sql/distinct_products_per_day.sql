SELECT date, count(DISTINCT product_id)::BIGINT AS distinct_products_sold
FROM product_sales GROUP BY date
