-- uses: shipments
SELECT s.order_id, s.seller_id,
       count(earlier.order_id) AS prior_delivered_count,
       count(*) FILTER (earlier.late) AS prior_late_count,
       prior_late_count / nullif(prior_delivered_count, 0) AS prior_late_pct
FROM shipments s
LEFT JOIN shipments earlier
  ON earlier.seller_id = s.seller_id AND earlier.order_delivered_customer_at < s.order_purchase_at
WHERE s.order_purchase_at IS NOT NULL
GROUP BY s.order_id, s.seller_id
