-- uses: parsed_lines, document_fields
SELECT doc_id,
       max(as_text) FILTER (name = 'order_id') AS order_id,
       max(as_whole) FILTER (name = 'review_score') AS review_score,
       max(as_text) FILTER (name = 'review_comment_message') AS review_comment_message
FROM parsed_lines JOIN document_fields USING (line_id, collection_name)
WHERE collection_name = 'order_reviews' AND updated_at >= '2018-11-15' AND updated_at < '2018-12-15'
GROUP BY line_id, doc_id
HAVING review_score <= 2
