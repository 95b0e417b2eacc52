-- uses: dim_date, fact_orders, seller_performance, seller_item_outcomes, delay_stage_shares
-- uses: status_labels
WITH keys(model_name, column_name, repeated, missing) AS (
    SELECT model_name, column_name,
           count(value) FILTER (copies > 1), ifnull(sum(copies) FILTER (value IS NULL), 0)
    FROM (VALUES
        ('dim_customer', 'customer_id'), ('dim_date', 'date_key'), ('dim_products', 'product_id'),
        ('dim_seller', 'seller_id'), ('fact_orders', 'order_id'),
        ('mart_seller_performance', 'seller_id'), ('mart_seller_perf', 'seller_id'),
        ('mart_delivery_delay_stages', 'stage')
    ) AS tested(model_name, column_name)
    LEFT JOIN (
        SELECT *, count(*) AS copies
        FROM (
            SELECT 'dim_customer' AS model_name, customer_id AS value FROM customers
            UNION ALL SELECT 'dim_date', date_key::VARCHAR FROM dim_date
            UNION ALL SELECT 'dim_products', product_id FROM products
            UNION ALL SELECT 'dim_seller', seller_id FROM sellers
            UNION ALL SELECT 'fact_orders', order_id FROM fact_orders
            UNION ALL SELECT 'mart_seller_performance', seller_id FROM seller_performance
            UNION ALL SELECT 'mart_seller_perf', seller_id FROM seller_item_outcomes
            UNION ALL SELECT 'mart_delivery_delay_stages', stage FROM delay_stage_shares
        )
        GROUP BY ALL
    ) USING (model_name)
    GROUP BY ALL
),
results(model_name, column_name, check_name, failures) AS (
    SELECT model_name, column_name, 'unique', repeated FROM keys
    UNION ALL SELECT model_name, column_name, 'not_null', missing::BIGINT FROM keys
    UNION ALL SELECT 'fact_orders', 'customer_id', 'not_null', count(*)
    FROM fact_orders WHERE customer_id IS NULL
    UNION ALL SELECT 'mart_seller_performance', 'late_delivery_pct', 'not_null', count(*)
    FROM seller_performance WHERE late_delivery_pct IS NULL
    UNION ALL SELECT 'mart_delivery_delay_stages', 'pct_of_delay', 'not_null', count(*)
    FROM delay_stage_shares WHERE pct_of_delay IS NULL
    UNION ALL SELECT 'fact_orders', 'customer_id', 'relationships', count(customer_id)
    FROM fact_orders ANTI JOIN customers USING (customer_id)
    UNION ALL SELECT 'mart_seller_perf', 'seller_id', 'relationships', count(seller_id)
    FROM seller_item_outcomes ANTI JOIN sellers USING (seller_id)
    UNION ALL SELECT 'fact_orders', 'delivery_status', 'accepted_values',
                     count(DISTINCT delivery_status)
    FROM fact_orders ANTI JOIN status_labels USING (delivery_status)
    UNION ALL SELECT 'mart_delivery_delay_stages', 'stage', 'accepted_values', count(DISTINCT stage)
    FROM delay_stage_shares WHERE stage NOT IN ('approval', 'seller_handling', 'transit')
)
SELECT *, failures = 0 AS passed FROM results
