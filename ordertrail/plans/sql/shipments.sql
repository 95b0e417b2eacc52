-- uses: wide_orders
-- Each known order once for each of its sellers.
SELECT *
FROM (SELECT DISTINCT order_id, seller_id FROM order_items WHERE seller_id IS NOT NULL)
JOIN wide_orders USING (order_id)
