-- uses: wide_orders
SELECT year(order_purchase_at)::INT AS year, isodow(order_purchase_at) >= 6 AS is_weekend,
       customer_state,
       count(*) AS order_count,
       count(*) FILTER (late) AS late_count,
       sum(exact_revenue)::DOUBLE AS total_revenue
FROM wide_orders
WHERE known_customer AND year(order_purchase_at) BETWEEN 2016 AND 2018
GROUP BY ALL
