SELECT (SELECT count(*) FROM products)::BIGINT AS products_rows,
       (SELECT count(*) FROM product_sales)::BIGINT AS sales_rows,
       (SELECT count(*) FROM sellers)::BIGINT AS sellers_rows,
       (SELECT avg(p.price * s.num_pieces_sold)
          FROM product_sales s JOIN products p ON s.product_id = p.product_id) AS average_sales
