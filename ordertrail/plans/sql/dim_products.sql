-- uses: stg_products
SELECT * FROM stg_products
