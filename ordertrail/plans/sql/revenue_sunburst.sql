-- uses: wide_orders
SELECT customer_state, delivery_status,
       count(*) AS order_count, sum(exact_revenue)::DOUBLE AS revenue
FROM wide_orders
WHERE customer_state IN (
    SELECT customer_state FROM wide_orders
    GROUP BY 1 ORDER BY sum(exact_revenue) DESC, 1 NULLS FIRST LIMIT 10
)
GROUP BY ALL
