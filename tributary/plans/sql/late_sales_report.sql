SELECT seller_id, CAST(date_trunc('month', date) AS DATE) AS month, count(*)::BIGINT AS late_rows,
       coalesce(sum(num_pieces_sold), 0)::BIGINT AS late_pieces
FROM product_sales WHERE date < DATE '2024-01-01' GROUP BY ALL
