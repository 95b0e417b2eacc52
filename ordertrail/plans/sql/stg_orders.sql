SELECT order_id, customer_id, order_status,
       order_purchase_timestamp AS order_purchase_at,
       order_approved_at,
       order_delivered_carrier_date AS order_delivered_carrier_at,
       order_delivered_customer_date AS order_delivered_customer_at,
       order_estimated_delivery_date AS order_estimated_delivery_at
FROM shop_orders
