WITH sold AS (
  SELECT product_id, coalesce(sum(num_pieces_sold), 0)::BIGINT AS pieces
  FROM product_sales WHERE product_id IS NOT NULL GROUP BY product_id
  ORDER BY pieces DESC, product_id LIMIT 10)
SELECT row_number() OVER (ORDER BY pieces DESC, product_id)::INT AS position, product_id, product_name, pieces
FROM sold LEFT JOIN products USING (product_id)
