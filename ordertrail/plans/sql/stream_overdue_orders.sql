-- uses: stream_order_upsert
SELECT order_id, order_status, order_estimated_delivery_date, as_of
FROM (SELECT *, max(updated_at) OVER () AS as_of FROM stream_order_upsert)
WHERE order_delivered_customer_date IS NULL AND order_estimated_delivery_date < as_of
  AND ifnull(order_status, '') NOT IN ('canceled', 'unavailable')
