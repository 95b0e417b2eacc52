SELECT DISTINCT ON (order_id) * EXCLUDE (update_id, updated_at, arrived_at), update_id, updated_at
FROM order_updates
ORDER BY updated_at DESC, update_id DESC
