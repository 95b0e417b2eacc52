-- uses: wide_orders
SELECT *, rank() OVER (PARTITION BY order_month ORDER BY revenue DESC) AS revenue_rank,
       sum(late_count) OVER recent / sum(order_count) OVER recent AS late_pct_3m
FROM (
    SELECT seller_id, order_month, count(DISTINCT order_id) AS order_count,
           count(DISTINCT order_id) FILTER (late) AS late_count,
           ifnull(sum(price), 0)::DOUBLE AS revenue
    FROM order_items JOIN wide_orders USING (order_id)
    WHERE seller_id IS NOT NULL AND order_month IS NOT NULL
    GROUP BY ALL
)
WINDOW recent AS (PARTITION BY seller_id ORDER BY order_month RANGE INTERVAL 2 MONTH PRECEDING)
