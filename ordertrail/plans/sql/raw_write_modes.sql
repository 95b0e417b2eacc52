-- uses: exported_documents, exported_fields
WITH reviews AS (SELECT * FROM exported_documents WHERE collection_name = 'order_reviews'),
merged AS (
    SELECT DISTINCT ON (doc_id) * FROM reviews WHERE delivery = 3
    ORDER BY updated_at DESC NULLS LAST, line_id DESC
),
stored AS (SELECT * FROM merged UNION ALL SELECT * FROM reviews ANTI JOIN merged USING (doc_id))
SELECT delivery AS load_number, doc_id,
       max(as_text) FILTER (name = 'review_id') AS review_id,
       max(as_text) FILTER (name = 'order_id') AS order_id,
       max(as_whole) FILTER (name = 'review_score') AS review_score,
       max(as_text) FILTER (name = 'review_comment_title') AS review_comment_title,
       max(as_text) FILTER (name = 'review_comment_message') AS review_comment_message,
       max(as_time) FILTER (name = 'review_creation_date') AS review_creation_date,
       max(as_time) FILTER (name = 'review_answer_timestamp') AS review_answer_timestamp,
       updated_at
FROM stored JOIN exported_fields USING (line_id)
GROUP BY line_id, delivery, doc_id, updated_at
