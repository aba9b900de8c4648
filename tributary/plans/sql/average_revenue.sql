SELECT avg(p.price * s.num_pieces_sold) AS average_sales
FROM product_sales s JOIN products p ON s.product_id = p.product_id
