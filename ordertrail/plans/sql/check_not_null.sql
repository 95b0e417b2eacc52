WITH cells(table_name, column_name, order_id, missing) AS (
    SELECT 'shop_orders',
           unnest(['customer_id', 'order_purchase_timestamp', 'order_estimated_delivery_date']),
           order_id,
           unnest([customer_id IS NULL, order_purchase_timestamp IS NULL,
                   order_estimated_delivery_date IS NULL])
    FROM shop_orders
    UNION ALL
    SELECT 'order_items', unnest(['product_id', 'seller_id', 'price']), order_id,
           unnest([product_id IS NULL, seller_id IS NULL, price IS NULL])
    FROM order_items
    UNION ALL
    SELECT 'order_reviews', 'review_score', order_id, review_score IS NULL FROM order_reviews
)
SELECT * EXCLUDE (missing) FROM cells WHERE missing
