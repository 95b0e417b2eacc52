SELECT order_id, ifnull(due, 0)::DOUBLE AS amount_due, ifnull(paid, 0)::DOUBLE AS amount_paid,
       (ifnull(paid, 0) - ifnull(due, 0))::DOUBLE AS difference,
       CASE
           WHEN paid IS NULL THEN 'no_payment'
           WHEN due IS NULL THEN 'no_items'
           ELSE if(paid > due, 'overpaid', 'underpaid')
       END AS finding
FROM (
    SELECT order_id, sum(ifnull(price, 0) + ifnull(freight_value, 0)) AS due
    FROM (SELECT DISTINCT * FROM order_items) GROUP BY ALL
)
FULL JOIN (
    SELECT order_id, sum(ifnull(payment_value, 0)) AS paid
    FROM (SELECT DISTINCT * FROM order_payments) GROUP BY ALL
) USING (order_id)
WHERE paid IS DISTINCT FROM due
