-- uses: wide_orders
SELECT seller_state, customer_state, count(*) AS item_count,
       ifnull(sum(freight_value), 0)::DOUBLE AS total_freight,
       count(DISTINCT order_id) AS order_count,
       count(DISTINCT order_id) FILTER (late) AS late_count,
       late_count / order_count AS late_pct,
       mean(round(transit_days * 24)) FILTER (nth = 1) / 24 AS avg_transit_days
FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, seller_state) AS nth
    FROM order_items JOIN sellers USING (seller_id)
)
JOIN wide_orders USING (order_id)
WHERE known_customer
GROUP BY seller_state, customer_state
