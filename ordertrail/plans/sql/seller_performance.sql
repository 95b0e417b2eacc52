-- uses: wide_orders
SELECT seller_id, count(DISTINCT i.order_id) AS order_count, count(*) AS item_count,
       sum(price)::DOUBLE AS total_revenue,
       sum(freight_value)::DOUBLE AS total_freight,
       count(order_delivered_carrier_at - shipping_limit_date) AS shipping_item_count,
       count(*) FILTER (order_delivered_carrier_at > shipping_limit_date)
           AS late_shipping_item_count,
       late_shipping_item_count / nullif(shipping_item_count, 0) AS late_shipping_pct,
       count(DISTINCT o.order_id) FILTER (late) AS late_delivery_order_count,
       count(DISTINCT o.order_id) AS delivered_order_count,
       late_delivery_order_count / nullif(delivered_order_count, 0) AS late_delivery_pct,
       mean(round(total_delivery_days * 24)) / 24 AS avg_delivery_days
FROM order_items i LEFT JOIN wide_orders o ON o.order_id = i.order_id
GROUP BY seller_id
