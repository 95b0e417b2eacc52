-- uses: state_revenue_risk
SELECT customer_state, total_revenue FROM state_revenue_risk ORDER BY 2 DESC, 1 LIMIT 10
