WITH hours AS (
    SELECT order_id,
           date_diff('us', order_estimated_delivery_date, order_delivered_customer_date) / 3.6e9
               AS delay_hours,
           date_diff('us', (SELECT min(shipping_limit_date) FROM order_items i
                            WHERE i.order_id = o.order_id), order_delivered_carrier_date) / 3.6e9
               AS overrun
    FROM shop_orders o
)
SELECT order_id, delay_hours, if(overrun < 0, 0, overrun) AS seller_overrun_hours,
       CASE
           WHEN overrun >= delay_hours THEN 'seller'
           WHEN overrun > 0 THEN 'both'
           WHEN overrun <= 0 THEN 'carrier'
           ELSE 'unknown'
       END AS cause
FROM hours
WHERE delay_hours > 0
