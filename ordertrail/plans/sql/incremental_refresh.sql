-- uses: synced_lines, exported_fields
WITH stored AS (
    SELECT s.collection_name,
           max(as_text) FILTER (name = 'order_id') AS order_id,
           max(as_text) FILTER (name = 'product_id') AS product_id,
           max(as_text) FILTER (name = 'product_category_name') AS category,
           max(as_text) FILTER (name = 'product_category_name_english') AS english,
           max(as_time) FILTER (name = 'order_purchase_timestamp') AS bought,
           max(as_time) FILTER (name = 'order_delivered_customer_date') AS arrived,
           max(as_time) FILTER (name = 'order_estimated_delivery_date') AS due,
           max(as_real) FILTER (name = 'product_weight_g') AS weight,
           max(as_real) FILTER (name = 'product_length_cm')
               * max(as_real) FILTER (name = 'product_height_cm')
               * max(as_real) FILTER (name = 'product_width_cm') / 5 AS bulk
    FROM synced_lines s JOIN exported_fields USING (line_id)
    WHERE run = 3
    GROUP BY s.collection_name, line_id
),
pairs AS (
    SELECT order_id, product_id, count(*) AS units FROM stored
    WHERE collection_name = 'order_items' GROUP BY ALL
)
SELECT t.english AS product_category_name_english,
       CASE
           WHEN p.weight + p.bulk IS NULL OR greatest(p.weight, p.bulk) > 15000
               THEN '5. Ultra-Heavy (>15kg)'
           WHEN greatest(p.weight, p.bulk) > 5000 THEN '4. Heavy (5.01kg-15kg)'
           WHEN greatest(p.weight, p.bulk) > 1000 THEN '3. Medium (1.01kg-5kg)'
           WHEN greatest(p.weight, p.bulk) > 250 THEN '2. Light (251g-1kg)'
           ELSE '1. Ultra-Light (<=250g)'
       END AS billable_weight_band,
       sum(units) AS product_item_count,
       mean(date_sub('hour', o.bought, o.arrived)::DOUBLE) / 24 AS avg_delivery_days,
       sum(if(o.arrived IS NULL, units, 0)) AS not_delivered_item_count,
       sum(if(o.arrived <= o.due, units, 0)) AS on_time_item_count,
       product_item_count - not_delivered_item_count - on_time_item_count AS late_item_count,
       late_item_count / product_item_count AS late_item_pct
FROM pairs i
JOIN stored o ON o.collection_name = 'shop_orders' AND o.order_id = i.order_id
JOIN stored p ON p.collection_name = 'products' AND p.product_id = i.product_id
LEFT JOIN stored t ON t.collection_name LIKE '%translation' AND t.category = p.category
GROUP BY 1, 2
