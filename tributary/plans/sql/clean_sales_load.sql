WITH orders AS (
  SELECT order_id, any_value(s.product_id) AS product_id, any_value(date) AS date, any_value(num_pieces_sold) AS pieces
  FROM (SELECT DISTINCT order_id, product_id, date, num_pieces_sold FROM product_sales) s GROUP BY order_id),
checked AS (
  SELECT order_id, date, price * pieces AS amount,
         CASE WHEN o.product_id IS NULL THEN 'null_product' WHEN p.product_id IS NULL THEN 'unknown_product'
              WHEN date IS NULL THEN 'null_date' WHEN pieces IS NULL THEN 'null_pieces'
              WHEN price IS NULL THEN 'null_price' ELSE 'clean' END AS status
  FROM orders o LEFT JOIN products p USING (product_id))
SELECT order_id, date, status, CASE WHEN status = 'clean' THEN amount END AS revenue FROM checked
