-- uses: wide_orders
WITH main AS (
    SELECT DISTINCT ON (order_id) *, sum(payment_value) OVER (PARTITION BY order_id) AS paid
    FROM (SELECT DISTINCT * FROM order_payments)
    ORDER BY payment_value DESC NULLS LAST, payment_sequential
)
SELECT order_month, payment_type, count(*) AS order_count,
       ifnull(sum(paid), 0)::DOUBLE AS total_paid,
       mean(payment_installments) AS avg_installments,
       mean(round(approval_delay_days * 24)) / 24 AS avg_approval_days,
       count(*) FILTER (late) / count(*) AS late_pct
FROM main JOIN wide_orders USING (order_id)
GROUP BY ALL
