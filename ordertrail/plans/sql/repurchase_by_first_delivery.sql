-- uses: wide_orders
WITH purchases AS (
    SELECT *, order_purchase_at::DATE AS day FROM wide_orders WHERE order_purchase_at IS NOT NULL
),
firsts AS (
    SELECT DISTINCT ON (customer_unique_id) * FROM purchases
    WHERE customer_unique_id IS NOT NULL ORDER BY order_purchase_at, order_id
)
SELECT delivery_status, count(*) AS buyer_count,
       count(*) FILTER (returned) AS returning_count,
       returning_count / buyer_count AS repurchase_rate
FROM (
    SELECT delivery_status,
           EXISTS (FROM purchases p WHERE p.customer_unique_id = f.customer_unique_id
                   AND p.day - f.day BETWEEN 1 AND 180) AS returned
    FROM firsts f
    WHERE day <= (SELECT max(day) - 180 FROM purchases)
)
GROUP BY delivery_status
