-- uses: stg_orders
SELECT * EXCLUDE (bought, approved, handed, arrived, due),
       (approved - bought) // 3600000000 / 24 AS approval_delay_days,
       (handed - approved) // 3600000000 / 24 AS seller_handling_days,
       (arrived - handed) // 3600000000 / 24 AS transit_days,
       (arrived - bought) // 3600000000 / 24 AS total_delivery_days,
       (arrived - due) // 3600000000 / 24 AS delivery_delay_days,
       CASE
           WHEN arrived IS NULL THEN 'not_delivered'
           WHEN due IS NULL OR arrived >= due + 192 * 3600000000 THEN 'late_8_plus_days'
           WHEN arrived >= due + 96 * 3600000000 THEN 'late_4_7_days'
           WHEN arrived > due THEN 'late_1_3_days'
           WHEN arrived > due - 24 * 3600000000 THEN 'on_time'
           ELSE 'early'
       END AS delivery_status
FROM (
    SELECT *,
           epoch_us(order_purchase_at) AS bought,
           epoch_us(order_approved_at) AS approved,
           epoch_us(order_delivered_carrier_at) AS handed,
           epoch_us(order_delivered_customer_at) AS arrived,
           epoch_us(order_estimated_delivery_at) AS due
    FROM stg_orders
)
