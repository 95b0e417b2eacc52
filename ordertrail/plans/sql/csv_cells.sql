-- One row per record and header column. `accepted` is null where there is no record.
SELECT record_id, dataset_name, column_name, accepted,
       if(text IN ('', 'NA', 'NaN', 'NULL'), NULL, text) AS as_text,
       try_cast(regexp_extract(text, '^(-?\d+)(\.0)?$', 1) AS BIGINT) AS as_whole,
       try_cast(regexp_extract(text, '^-?\d+(\.\d+)?$') AS DECIMAL(12, 2)) AS as_money,
       if(regexp_full_match(text, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'),
          try_strptime(text, '%Y-%m-%d %H:%M:%S'), NULL) AS as_time
FROM (
    SELECT *, if(field LIKE '"%', replace(field[2:-2], '""', '"'), field) AS text
    FROM (
        SELECT record_id, dataset_name, len(fields) <= len(header) AS accepted,
               unnest(header) AS column_name, unnest(fields[:len(header)]) AS field
        FROM (
            SELECT *, string_split(header_line, ',') AS header,
                   regexp_extract_all(nullif(record_text, '') || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
                       AS fields
            FROM csv_records
        )
    )
)
