-- uses: seller_performance
SELECT (row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, seller_id NULLS FIRST))::INT
           AS row_rank,
       seller_id, order_count, item_count, total_revenue,
       COLUMNS('_pct$'), avg_delivery_days
FROM seller_performance
WHERE order_count >= 20
QUALIFY row_rank <= 100
