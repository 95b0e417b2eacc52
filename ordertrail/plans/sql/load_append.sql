SELECT 0 AS load_number, NULL::BIGINT AS update_id, * FROM shop_orders
UNION ALL
SELECT 1 + (arrived_at >= '2018-11-15')::INT + (arrived_at >= '2018-12-15')::INT,
       * EXCLUDE (updated_at, arrived_at)
FROM order_updates
