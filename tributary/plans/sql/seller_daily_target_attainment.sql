SELECT s.seller_id, se.seller_name, s.date, count(*)::BIGINT AS sales_count,
       coalesce(sum(s.num_pieces_sold), 0)::BIGINT AS pieces, se.daily_target,
       coalesce(sum(s.num_pieces_sold), 0) >= se.daily_target AS target_met
FROM product_sales s JOIN sellers se ON s.seller_id = se.seller_id
WHERE s.date IS NOT NULL
GROUP BY s.seller_id, se.seller_name, s.date, se.daily_target
