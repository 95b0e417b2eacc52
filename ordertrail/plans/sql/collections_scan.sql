-- uses: parsed_lines
SELECT collection_name,
       (row_number() OVER (PARTITION BY collection_name ORDER BY updated_at, doc_id, line_id))::INT
           AS row_rank,
       doc_id, updated_at,
       array_to_string(list_sort(list_filter(json_keys(doc), lambda k: k <> 'audit')), ',')
           AS field_names
FROM parsed_lines
WHERE updated_at >= '2018-12-01'
QUALIFY row_rank <= 100
