WITH placed AS (
    SELECT *,
           row_number() OVER (PARTITION BY order_id ORDER BY updated_at, update_id) AS place,
           row_number() OVER (PARTITION BY order_id, order_status ORDER BY updated_at, update_id)
               AS place_in_status
    FROM (SELECT DISTINCT * FROM order_updates)
)
SELECT order_id, (row_number() OVER periods)::INT AS period_number, order_status,
       min(updated_at) AS valid_from,
       lead(min(updated_at)) OVER periods AS valid_to,
       count(*) AS version_count
FROM placed
GROUP BY order_id, order_status, place - place_in_status
WINDOW periods AS (PARTITION BY order_id ORDER BY min(place))
