-- uses: mart_row_counts, dim_date
WITH core(model_name, row_count) AS (
    SELECT unnest(['stg_orders', 'int_order_delivery_stages', 'fact_orders']), count(*)
    FROM shop_orders
    UNION ALL SELECT 'stg_order_items', count(*) FROM order_items
    UNION ALL SELECT 'stg_order_reviews', count(*) FROM order_reviews
    UNION ALL SELECT unnest(['stg_customers', 'dim_customer']), count(*) FROM customers
    UNION ALL SELECT unnest(['stg_sellers', 'dim_seller']), count(*) FROM sellers
    UNION ALL SELECT unnest(['stg_products', 'dim_products']), count(*) FROM products
    UNION ALL SELECT 'dim_date', count(*) FROM dim_date
)
SELECT model_name, 'warehouse' AS namespace_name,
       if(left(model_name, 3) IN ('stg', 'int'), 'view', 'table') AS materialization, row_count
FROM core
UNION ALL
SELECT model_name, 'reporting', 'table', row_count FROM mart_row_counts
