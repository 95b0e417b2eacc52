SELECT order_id, product_id, count(*) AS items_in_order FROM order_items GROUP BY ALL
