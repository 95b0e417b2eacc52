WITH unaccepted(table_name, column_name, bad_value) AS (
    SELECT 'shop_orders', 'order_status', order_status FROM shop_orders
    WHERE order_status NOT IN
        ('created', 'processing', 'shipped', 'delivered', 'canceled', 'unavailable')
    UNION ALL SELECT 'order_reviews', 'review_score', review_score::VARCHAR FROM order_reviews
    WHERE review_score NOT BETWEEN 1 AND 5
    UNION ALL SELECT 'order_payments', 'payment_type', payment_type FROM order_payments
    WHERE payment_type NOT IN ('card', 'wallet', 'bank_slip', 'gift_code')
)
SELECT *, count(*) AS row_count FROM unaccepted GROUP BY ALL
