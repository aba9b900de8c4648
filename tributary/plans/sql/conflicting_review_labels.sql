SELECT ReviewText,
       count(DISTINCT review_id) FILTER (WHERE Sentiment = 1)::BIGINT AS positive_ids,
       count(DISTINCT review_id) FILTER (WHERE Sentiment = 0)::BIGINT AS negative_ids
FROM reviews GROUP BY ReviewText
HAVING count(DISTINCT review_id) FILTER (WHERE Sentiment = 1) > 0
   AND count(DISTINCT review_id) FILTER (WHERE Sentiment = 0) > 0
