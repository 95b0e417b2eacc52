SELECT row_number() OVER (ORDER BY updated_at DESC, update_id) AS row_rank,
       update_id, order_id, order_status, updated_at
FROM order_updates
WHERE updated_at > '2018-11-15' AND updated_at <= '2018-12-15'
