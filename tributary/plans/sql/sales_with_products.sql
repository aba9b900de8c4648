SELECT s.order_id, s.product_id, s.seller_id, s.date, s.num_pieces_sold, s.bill_raw_text,
       p.product_name, p.price
FROM product_sales s JOIN products p ON s.product_id = p.product_id
