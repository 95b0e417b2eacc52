WITH feed AS (
    SELECT DISTINCT update_id, order_id, order_status, updated_at, arrived_at,
           1 + (arrived_at >= '2018-11-15')::INT + (arrived_at >= '2018-12-15')::INT AS run_number
    FROM order_updates
)
SELECT * FROM feed f
WHERE updated_at >= ALL (SELECT max(e.updated_at) FROM feed e
                         WHERE e.run_number < f.run_number GROUP BY e.run_number)
