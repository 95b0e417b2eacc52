SELECT * EXCLUDE (arrived_at)
FROM order_updates
WHERE updated_at >= '2018-11-15' AND updated_at < '2018-12-15'
  AND order_status = 'delivered' AND updated_at <> '2018-12-01'
