WITH orders AS (
  SELECT order_id, any_value(s.product_id) AS product_id, any_value(date) AS date, any_value(num_pieces_sold) AS pieces
  FROM (SELECT DISTINCT order_id, product_id, date, num_pieces_sold FROM product_sales) s GROUP BY order_id),
earned AS (
  SELECT p.product_id, any_value(product_name) AS product_name,
         coalesce(sum(round(price * 100)::BIGINT * pieces) FILTER (date IS NOT NULL), 0)::BIGINT AS revenue_cents
  FROM products p LEFT JOIN orders o USING (product_id) GROUP BY p.product_id),
ranked AS (
  SELECT *, row_number() OVER best AS position, (sum(revenue_cents) OVER best)::BIGINT AS cum, (sum(revenue_cents) OVER ())::BIGINT AS total
  FROM earned WINDOW best AS (ORDER BY revenue_cents DESC, product_id))
SELECT product_id, product_name, revenue_cents, position, CASE WHEN total > 0 THEN cum / total END AS cumulative_share,
       CASE WHEN total > 0 AND 100 * (cum - revenue_cents) < 80 * total THEN 'A'
            WHEN total > 0 AND 100 * (cum - revenue_cents) < 95 * total THEN 'B' ELSE 'C' END AS class
FROM ranked
