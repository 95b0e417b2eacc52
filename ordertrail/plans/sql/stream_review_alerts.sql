SELECT order_id, review_id, min(review_score) AS review_score,
       min(review_answer_timestamp) AS first_answered_at,
       order_delivered_customer_date AS delivered_at
FROM order_reviews r JOIN shop_orders USING (order_id)
WHERE order_delivered_customer_date > order_estimated_delivery_date AND r.review_score IN (1, 2)
  AND review_answer_timestamp BETWEEN order_delivered_customer_date - INTERVAL 720 HOUR
                                  AND order_delivered_customer_date + INTERVAL 720 HOUR
GROUP BY ALL
