-- uses: dim_date, wide_orders
SELECT *, sum(late_count) OVER recent / nullif(sum(delivered_count) OVER recent, 0) AS late_pct_28d
FROM dim_date,
     LATERAL (SELECT count(*) AS purchased_count
              FROM wide_orders WHERE order_purchase_at::DATE = date_key),
     LATERAL (SELECT count(*) AS delivered_count, count(*) FILTER (late) AS late_count
              FROM wide_orders WHERE order_delivered_customer_at::DATE = date_key)
WINDOW recent AS (ORDER BY date_key ROWS 27 PRECEDING)
