WITH feed AS (SELECT DISTINCT *, arrived_at::DATE AS arrival_day FROM order_updates),
days AS (
    SELECT arrival_day,
           (SELECT max(updated_at) FROM feed e WHERE e.arrival_day < d.arrival_day) AS cursor_value
    FROM (SELECT DISTINCT arrival_day FROM feed) d
)
SELECT arrival_day, cursor_value, count(*) AS arrived_count,
       count(*) FILTER (updated_at < cursor_value) AS missed_count,
       count(DISTINCT order_id) FILTER (updated_at < cursor_value) AS missed_order_count,
       max(if(updated_at < cursor_value,
              (epoch_us(cursor_value) - epoch_us(updated_at) + 999999) // 1000000, 0))
           AS lookback_seconds
FROM feed JOIN days USING (arrival_day)
GROUP BY ALL
