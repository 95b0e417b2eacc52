WITH keys(table_name, column_name, key_value) AS (
    SELECT 'shop_orders', 'order_id', order_id FROM shop_orders
    UNION ALL SELECT 'customers', 'customer_id', customer_id FROM customers
    UNION ALL SELECT 'customers', 'customer_unique_id', customer_unique_id FROM customers
    UNION ALL SELECT 'order_reviews', 'review_id', review_id FROM order_reviews
    UNION ALL SELECT 'order_reviews', 'order_id', order_id FROM order_reviews
)
SELECT *, count(*) AS row_count
FROM keys
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
