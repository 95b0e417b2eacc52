-- uses: monthly_sales
SELECT (row_number() OVER (ORDER BY order_month NULLS FIRST))::INT AS row_rank,
       order_month, order_count, total_revenue
FROM monthly_sales
QUALIFY row_rank <= 30
