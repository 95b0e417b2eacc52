-- uses: stream_order_upsert
SELECT * FROM stream_order_upsert
UNION ALL BY NAME
SELECT * FROM shop_orders ANTI JOIN stream_order_upsert USING (order_id)
