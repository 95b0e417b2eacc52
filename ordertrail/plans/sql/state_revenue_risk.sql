-- uses: wide_orders
SELECT customer_state, sum(exact_revenue)::DOUBLE AS total_revenue,
       count(*) AS total_orders,
       count(*) FILTER (late) AS late_orders,
       sum(if(late, exact_revenue, 0))::DOUBLE AS late_revenue,
       late_orders / total_orders AS late_delivery_pct,
       late_revenue / nullif(total_revenue, 0) AS late_revenue_pct
FROM wide_orders
WHERE customer_state IS NOT NULL
GROUP BY customer_state
