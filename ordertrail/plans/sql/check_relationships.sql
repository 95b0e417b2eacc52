WITH orphans(table_name, column_name, missing_value) AS (
    SELECT 'shop_orders', 'customer_id', customer_id
    FROM shop_orders ANTI JOIN customers USING (customer_id)
    UNION ALL SELECT 'order_items', 'order_id', order_id
    FROM order_items ANTI JOIN shop_orders USING (order_id)
    UNION ALL SELECT 'order_reviews', 'order_id', order_id
    FROM order_reviews ANTI JOIN shop_orders USING (order_id)
    UNION ALL SELECT 'order_payments', 'order_id', order_id
    FROM order_payments ANTI JOIN shop_orders USING (order_id)
    UNION ALL SELECT 'order_items', 'product_id', product_id
    FROM order_items ANTI JOIN products USING (product_id)
    UNION ALL SELECT 'order_items', 'seller_id', seller_id
    FROM order_items ANTI JOIN sellers USING (seller_id)
    UNION ALL SELECT 'products', 'product_category_name', product_category_name
    FROM products ANTI JOIN product_category_name_translation USING (product_category_name)
)
SELECT *, count(*) AS row_count FROM orphans WHERE missing_value IS NOT NULL GROUP BY ALL
