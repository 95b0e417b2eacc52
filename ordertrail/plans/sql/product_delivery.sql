-- uses: wide_orders, dim_products, billable_weight_band
SELECT product_category_name_english, b.billable_weight_band, count(*) AS product_item_count,
       mean(round(total_delivery_days * 24)) FILTER (nth = 1) / 24 AS avg_delivery_days,
       count(*) FILTER (undelivered) AS not_delivered_item_count,
       count(*) FILTER (punctual) AS on_time_item_count,
       count(*) FILTER (late) AS late_item_count,
       late_item_count / product_item_count AS late_item_pct
FROM (SELECT *, row_number() OVER (PARTITION BY order_id, product_id) AS nth FROM order_items)
JOIN wide_orders USING (order_id)
JOIN dim_products USING (product_id)
JOIN billable_weight_band b USING (product_id)
GROUP BY 1, 2
