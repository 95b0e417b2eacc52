SELECT date_trunc('hour', updated_at) AS window_start, order_status, count(*) AS update_count,
       count(*) FILTER (date_trunc('hour', arrived_at) > updated_at) AS late_arrival_count
FROM (SELECT DISTINCT * FROM order_updates)
GROUP BY ALL
