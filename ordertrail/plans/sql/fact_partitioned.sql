-- uses: wide_orders
SELECT order_purchase_at::DATE AS order_date, customer_state,
       count(*) AS order_count,
       count(*) FILTER (review_count > 0) AS reviewed_count,
       sum(exact_revenue)::DOUBLE AS total_revenue
FROM wide_orders
GROUP BY ALL
