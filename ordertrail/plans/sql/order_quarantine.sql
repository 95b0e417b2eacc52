SELECT order_id,
       concat_ws(
           ',',
           if(c.customer_id IS NULL, 'no_customer', NULL),
           if(order_estimated_delivery_date IS NULL, 'no_estimate', NULL),
           if(order_purchase_timestamp IS NULL, 'no_purchase_time', NULL),
           if(times <> list_sort(times), 'out_of_order', NULL),
           if(order_status = 'delivered' AND order_delivered_customer_date IS NULL,
              'status_mismatch', NULL)
       ) AS reasons
FROM (
    SELECT *,
           list_filter([order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
                        order_delivered_customer_date], lambda t: t IS NOT NULL) AS times
    FROM shop_orders
) o
LEFT JOIN customers c ON c.customer_id = o.customer_id
WHERE reasons <> ''
