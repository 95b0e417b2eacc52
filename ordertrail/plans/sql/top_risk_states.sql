-- uses: state_revenue_risk
SELECT (row_number() OVER (ORDER BY s.total_revenue DESC, customer_state))::INT AS row_rank,
       customer_state,
       round_even(s.total_revenue, 0) AS total_revenue,
       total_orders, late_orders,
       round_even(s.late_revenue, 0) AS late_revenue,
       round_even(late_delivery_pct * 100 * 10, 0) / 10 AS late_delivery_percent,
       round_even(late_revenue_pct * 100 * 10, 0) / 10 AS late_revenue_percent
FROM state_revenue_risk s
QUALIFY row_rank <= 10
