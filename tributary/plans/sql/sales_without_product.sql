SELECT order_id, product_id,
       CASE WHEN product_id IS NULL THEN 'null_product' ELSE 'unknown_product' END AS reason
FROM product_sales s
WHERE product_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = s.product_id)
