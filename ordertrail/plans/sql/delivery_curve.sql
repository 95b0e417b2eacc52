-- uses: wide_orders
WITH followed AS (
    SELECT customer_state, NOT undelivered AS delivered,
           (ifnull(order_delivered_customer_at, clock)::DATE - order_purchase_at::DATE)::INT AS day
    FROM (
        SELECT *, max(greatest(order_purchase_at, order_delivered_customer_at)) OVER () AS clock
        FROM wide_orders
    )
    WHERE day >= 0 AND (delivered OR ifnull(order_status, '') NOT IN ('canceled', 'unavailable'))
),
days AS (
    SELECT customer_state, day,
           (SELECT count(*) FROM followed o
            WHERE o.customer_state IS NOT DISTINCT FROM f.customer_state AND o.day >= f.day)
               AS waiting_count,
           count(*) AS delivered_count
    FROM followed f
    WHERE delivered
    GROUP BY customer_state, day
)
SELECT *, 1 - product(1 - delivered_count / waiting_count)
                  OVER (PARTITION BY customer_state ORDER BY day) AS delivered_share
FROM days
