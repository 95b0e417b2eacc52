-- uses: fact_orders
SELECT delivery_status, count(*) AS order_count,
       mean(avg_review_score) AS avg_review_score,
       mean(round(total_delivery_days * 24)) / 24 AS avg_delivery_days,
       mean(round(delivery_delay_days * 24)) / 24 AS avg_delivery_delay_days
FROM fact_orders f
WHERE order_id IN (SELECT order_id FROM order_reviews WHERE review_score IS NOT NULL)
GROUP BY ALL
