SELECT order_id, count(*) AS item_count,
       sum(price)::DOUBLE AS order_revenue, sum(freight_value)::DOUBLE AS order_freight
FROM order_items
GROUP BY ALL
