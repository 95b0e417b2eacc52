-- uses: wide_orders
WITH purchases AS (
    SELECT customer_unique_id AS buyer, order_month,
           min(order_month) OVER (PARTITION BY customer_unique_id) AS cohort_month
    FROM wide_orders
    WHERE customer_unique_id IS NOT NULL AND order_month IS NOT NULL
)
SELECT cohort_month, date_diff('month', cohort_month, order_month)::INT AS months_since,
       count(*) AS order_count, count(DISTINCT buyer) AS active_buyers, cohort_size,
       active_buyers / cohort_size AS retention
FROM purchases
JOIN (SELECT cohort_month, count(DISTINCT buyer) AS cohort_size FROM purchases GROUP BY ALL)
    USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
