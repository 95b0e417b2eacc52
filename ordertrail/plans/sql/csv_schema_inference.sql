-- uses: csv_cells
SELECT * EXCLUDE (filled),
       filled - integer_count - decimal_count - timestamp_count AS text_count,
       CASE
           WHEN filled = 0 OR ends_with(column_name, 'zip_code_prefix') THEN 'string'
           WHEN filled = integer_count THEN 'bigint'
           WHEN filled = integer_count + decimal_count THEN 'double'
           WHEN filled = timestamp_count THEN 'timestamp'
           ELSE 'string'
       END AS inferred_type
FROM (
    SELECT dataset_name, column_name,
           count(as_text) FILTER (accepted) AS filled,
           count(*) FILTER (accepted AND as_text IS NULL) AS null_count,
           count(*) FILTER (accepted AND regexp_full_match(as_text, '-?\d+')) AS integer_count,
           count(*) FILTER (accepted AND regexp_full_match(as_text, '-?\d+\.\d+')) AS decimal_count,
           count(as_time) FILTER (accepted) AS timestamp_count
    FROM csv_cells
    GROUP BY ALL
)
