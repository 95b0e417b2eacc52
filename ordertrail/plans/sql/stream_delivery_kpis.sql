-- uses: stream_order_upsert AS shop_orders, wide_orders
SELECT customer_state, count(*) AS order_count,
       count(*) FILTER (undelivered) AS not_delivered_count,
       count(*) FILTER (punctual) AS on_time_count,
       count(*) FILTER (late) AS late_count,
       late_count / order_count AS late_pct
FROM wide_orders
GROUP BY customer_state
