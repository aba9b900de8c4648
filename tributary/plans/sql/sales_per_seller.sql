SELECT se.seller_id, se.seller_name,
       count(s.seller_id)::BIGINT AS sales_count,
       coalesce(sum(s.num_pieces_sold), 0)::BIGINT AS pieces
FROM sellers se LEFT JOIN product_sales s ON s.seller_id = se.seller_id
GROUP BY se.seller_id, se.seller_name
