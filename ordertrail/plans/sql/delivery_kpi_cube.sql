-- uses: wide_orders
SELECT ['month_state', 'month', 'state', 'all'][grouping(order_month, customer_state) + 1] AS level,
       order_month, customer_state, count(*) AS order_count,
       count(DISTINCT customer_unique_id) AS buyer_count,
       count(*) FILTER (late) AS late_count,
       late_count / nullif(order_count, 0) AS late_pct,
       ifnull(sum(exact_revenue), 0)::DOUBLE AS total_revenue
FROM wide_orders
WHERE known_customer
GROUP BY CUBE (order_month, customer_state)
