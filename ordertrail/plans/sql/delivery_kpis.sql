-- uses: wide_orders
SELECT order_month, customer_state, count(*) AS order_count,
       count(*) FILTER (undelivered) AS not_delivered_count,
       count(*) FILTER (punctual) AS on_time_count,
       count(*) FILTER (late) AS late_count,
       late_count / order_count AS late_pct,
       mean(round(total_delivery_days * 24)) / 24 AS avg_delivery_days,
       mean(round(seller_handling_days * 24)) / 24 AS avg_seller_handling_days,
       mean(round(transit_days * 24)) / 24 AS avg_transit_days,
       sum(exact_revenue)::DOUBLE AS total_revenue
FROM wide_orders
WHERE known_customer
GROUP BY order_month, customer_state
