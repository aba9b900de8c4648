SELECT product_id, any_value(product_name) AS product_name, count(*)::BIGINT AS sales_count,
       sum(price * num_pieces_sold) AS revenue
FROM product_sales JOIN products USING (product_id) GROUP BY product_id
