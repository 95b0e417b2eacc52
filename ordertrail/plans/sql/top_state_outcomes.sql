-- uses: wide_orders, top_states
SELECT customer_state, delivery_status,
       count(*) AS order_count, sum(exact_revenue)::DOUBLE AS revenue
FROM wide_orders SEMI JOIN top_states USING (customer_state)
GROUP BY ALL
