-- uses: fact_orders
-- The order fact with its customer and the flags that most results need.
SELECT f.*, c.* EXCLUDE (customer_id),
       c.customer_id IS NOT NULL AS known_customer,
       date_trunc('month', order_purchase_at)::DATE AS order_month,
       order_revenue::DECIMAL(20, 2) AS exact_revenue,
       starts_with(delivery_status, 'late') AS late,
       order_delivered_customer_at IS NULL AS undelivered,
       NOT late AND NOT undelivered AS punctual
FROM fact_orders f LEFT JOIN customers c ON c.customer_id = f.customer_id
