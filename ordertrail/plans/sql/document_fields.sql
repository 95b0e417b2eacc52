-- uses: parsed_lines
-- Every top-level field of every good document, read as each of the declared types.
SELECT line_id, collection_name, name, text AS as_text,
       try_cast(regexp_extract(text, '^(-?\d+)(\.0+)?$', 1) AS BIGINT) AS as_whole,
       try_cast(regexp_extract(text, '^-?\d+(\.\d+)?$') AS DOUBLE) AS as_real,
       try_cast(regexp_extract(text, '^-?\d+(\.\d+)?$') AS DECIMAL(12, 2)) AS as_money,
       ifnull(try_cast(value ->> '/$date' AS TIMESTAMPTZ) AT TIME ZONE 'UTC',
              if(length(text) = 19, try_strptime(text, '%Y-%m-%d %H:%M:%S'), NULL)) AS as_time
FROM (
    SELECT *,
           coalesce(value ->> '/$numberDecimal', value ->> '/$numberLong',
                    nullif(value ->> '/$numberDouble', 'NaN'),
                    if(json_type(value) IN ('OBJECT', 'ARRAY', 'BOOLEAN'), NULL, value ->> '$'))
               AS text
    FROM (
        SELECT *, json_extract(doc, '/' || name) AS value
        FROM (SELECT *, unnest(json_keys(doc)) AS name FROM parsed_lines)
    )
)
