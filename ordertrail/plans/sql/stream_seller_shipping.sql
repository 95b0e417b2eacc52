SELECT seller_id, window_start, count(*) AS shipping_item_count,
       count(*) FILTER (late) AS late_shipping_item_count,
       late_shipping_item_count / shipping_item_count AS late_shipping_pct
FROM (
    SELECT seller_id, order_delivered_carrier_date > shipping_limit_date AS late,
           date_trunc('week', shipping_limit_date)::DATE - unnest([0, 7, 14, 21]) AS window_start
    FROM order_items JOIN shop_orders USING (order_id)
)
WHERE seller_id IS NOT NULL AND late IS NOT NULL
GROUP BY seller_id, window_start
