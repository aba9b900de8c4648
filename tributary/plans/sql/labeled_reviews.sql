SELECT review_id, ReviewText AS text, coalesce(Sentiment = 1, false) AS label FROM reviews
