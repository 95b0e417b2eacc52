-- uses: parsed_lines, document_fields
SELECT line_id, doc_id,
       max(as_text) FILTER (name = 'order_id') AS order_id,
       max(as_whole) FILTER (name = 'order_item_id') AS order_item_id,
       max(as_text) FILTER (name = 'product_id') AS product_id,
       max(as_text) FILTER (name = 'seller_id') AS seller_id,
       max(as_time) FILTER (name = 'shipping_limit_date') AS shipping_limit_date,
       max(as_money) FILTER (name = 'price') AS price,
       max(as_money) FILTER (name = 'freight_value') AS freight_value
FROM parsed_lines JOIN document_fields USING (line_id, collection_name)
WHERE collection_name = 'order_items'
GROUP BY ALL
