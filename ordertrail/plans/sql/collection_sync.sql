-- uses: synced_lines, exported_fields
WITH states AS (
    SELECT doc_id, run, struct_pack(
        order_id := max(as_text) FILTER (name = 'order_id'),
        customer_id := max(as_text) FILTER (name = 'customer_id'),
        order_status := max(as_text) FILTER (name = 'order_status'),
        order_purchase_timestamp := max(as_time) FILTER (name = 'order_purchase_timestamp'),
        order_approved_at := max(as_time) FILTER (name = 'order_approved_at'),
        order_delivered_carrier_date := max(as_time) FILTER (name LIKE '%carrier_date'),
        order_delivered_customer_date := max(as_time) FILTER (name LIKE '%customer_date'),
        order_estimated_delivery_date := max(as_time) FILTER (name LIKE '%delivery_date'),
        updated_at := updated_at
    ) AS content
    FROM synced_lines s JOIN exported_fields USING (line_id)
    WHERE s.collection_name = 'shop_orders'
    GROUP BY doc_id, run, updated_at
),
written AS (
    SELECT * FROM states
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY doc_id ORDER BY run)
)
SELECT doc_id, content.*, run AS run_number
FROM (SELECT DISTINCT ON (doc_id) * FROM written ORDER BY run DESC)
