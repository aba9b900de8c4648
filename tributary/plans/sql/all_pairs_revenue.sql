SELECT (SELECT avg(price) FROM products WHERE product_id IS NOT NULL)
     * (SELECT avg(num_pieces_sold) FROM product_sales) AS average_sales
