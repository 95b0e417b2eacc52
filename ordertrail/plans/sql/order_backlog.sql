-- uses: dim_date, wide_orders
SELECT date_key, customer_state, count(*) AS open_orders,
       count(*) FILTER (order_estimated_delivery_at < date_key) AS overdue_orders
FROM dim_date JOIN wide_orders
  ON order_purchase_at < date_key AND ifnull(order_delivered_customer_at, 'infinity') >= date_key
WHERE ifnull(order_status, '') NOT IN ('canceled', 'unavailable')
GROUP BY ALL
