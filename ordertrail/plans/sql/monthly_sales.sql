-- uses: wide_orders
SELECT order_month, count(*) AS order_count,
       sum(exact_revenue)::DOUBLE AS total_revenue,
       sum(order_freight::DECIMAL(20, 2))::DOUBLE AS total_freight,
       total_revenue / order_count AS avg_order_value
FROM wide_orders
GROUP BY order_month
