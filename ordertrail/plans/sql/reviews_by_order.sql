SELECT order_id, mean(review_score) AS avg_review_score, count(*) AS review_count
FROM order_reviews
GROUP BY ALL
