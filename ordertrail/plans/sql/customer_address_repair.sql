-- uses: dim_geolocation
WITH spellings AS (
    SELECT DISTINCT ON (folded) strip_accents(lower(trim(name))) AS folded, name
    FROM (
        SELECT name, count(*) AS uses
        FROM (SELECT customer_city FROM customers
              UNION ALL SELECT geolocation_city FROM geolocation) cities(name)
        GROUP BY name
    )
    ORDER BY name <> nfc_normalize(trim(name)), uses DESC, name
),
mended AS (
    SELECT c.*, s.name AS city,
           upper(ifnull(nullif(trim(customer_state), ''), nullif(trim(g.state), ''))) AS state
    FROM (
        SELECT *, if(regexp_full_match(customer_zip_code_prefix, '\d{1,4}'),
                     right('0000' || customer_zip_code_prefix, 5), customer_zip_code_prefix) AS zip
        FROM customers
    ) c
    LEFT JOIN dim_geolocation g ON g.zip_code_prefix = c.zip
    LEFT JOIN spellings s ON s.folded = strip_accents(lower(trim(ifnull(customer_city, g.city))))
)
SELECT customer_id, customer_unique_id,
       zip AS customer_zip_code_prefix, city AS customer_city, state AS customer_state,
       nullif(concat_ws(
           ',',
           if(zip IS DISTINCT FROM m.customer_zip_code_prefix, 'zip_code_prefix', NULL),
           if(city IS DISTINCT FROM m.customer_city, 'city', NULL),
           if(state IS DISTINCT FROM m.customer_state, 'state', NULL)
       ), '') AS repairs
FROM mended m
