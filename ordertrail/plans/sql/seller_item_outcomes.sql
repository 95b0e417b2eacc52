-- uses: wide_orders
SELECT seller_id, seller_city, seller_state, count(*) AS seller_item_count,
       count(*) FILTER (undelivered) AS not_delivered_item_count,
       count(*) FILTER (punctual) AS on_time_item_count,
       count(*) FILTER (late) AS late_item_count,
       late_item_count / seller_item_count AS late_item_pct,
       (sum(exact_revenue) FILTER (nth = 1))::DOUBLE AS seller_total_revenue
FROM (SELECT *, row_number() OVER (PARTITION BY order_id, seller_id) AS nth FROM order_items)
JOIN wide_orders USING (order_id)
JOIN sellers USING (seller_id)
GROUP BY seller_id, seller_city, seller_state
