-- uses: parsed_lines, document_fields
WITH newest AS (
    SELECT DISTINCT ON (collection_name, doc_id) * FROM parsed_lines
    WHERE doc_id IS NOT NULL AND collection_name IN ('customers', 'order_reviews', 'sellers')
    ORDER BY updated_at DESC NULLS LAST, line_id DESC
),
filled AS (
    SELECT line_id, string_agg(name, ',' ORDER BY name) AS names
    FROM document_fields
    JOIN information_schema.columns ON table_name = collection_name AND column_name = name
    WHERE NOT regexp_matches(name, 'unique_id|zip_code_prefix|comment')
      AND CASE data_type
              WHEN 'VARCHAR' THEN as_text IS NOT NULL
              WHEN 'BIGINT' THEN as_whole IS NOT NULL
              ELSE as_time IS NOT NULL
          END
    GROUP BY line_id
)
SELECT collection_name, doc_id, updated_at,
       if(row_number() OVER (PARTITION BY collection_name ORDER BY updated_at NULLS FIRST, doc_id)
              <= 100, 1, 2) AS run_number,
       ifnull(names, '') AS filled_columns
FROM newest LEFT JOIN filled USING (line_id)
