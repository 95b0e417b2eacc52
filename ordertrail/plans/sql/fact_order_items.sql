-- uses: wide_orders, dim_products
SELECT DISTINCT order_id, order_item_id, product_id, seller_id, price, freight_value,
       order_purchase_at::DATE AS order_date,
       customer_state, seller_state, product_category_name_english,
       order_delivered_carrier_at > shipping_limit_date AS shipped_late,
       delivery_status
FROM order_items
LEFT JOIN wide_orders USING (order_id)
LEFT JOIN sellers USING (seller_id)
LEFT JOIN dim_products USING (product_id)
