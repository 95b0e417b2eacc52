SELECT min(bought) AS earliest_order, max(bought) AS latest_order,
       min(arrived) AS earliest_delivery, max(arrived) AS latest_delivery
FROM (
    SELECT order_purchase_timestamp AS bought, order_delivered_customer_date AS arrived
    FROM shop_orders
)
