-- uses: wide_orders
SELECT customer_state, len(days) AS order_count,
       days[(len(days) * 50 + 99) // 100] AS p50_days,
       days[(len(days) * 90 + 99) // 100] AS p90_days,
       days[(len(days) * 99 + 99) // 100] AS p99_days,
       days[-1] AS max_days
FROM (
    SELECT customer_state, list(total_delivery_days ORDER BY total_delivery_days) AS days
    FROM wide_orders
    WHERE total_delivery_days IS NOT NULL
    GROUP BY ALL
)
