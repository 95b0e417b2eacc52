SELECT product_id,
       CASE
           WHEN weight + bulk IS NULL OR weight > 15000 OR bulk > 15000
               THEN '5. Ultra-Heavy (>15kg)'
           WHEN weight > 5000 OR bulk > 5000 THEN '4. Heavy (5.01kg-15kg)'
           WHEN weight > 1000 OR bulk > 1000 THEN '3. Medium (1.01kg-5kg)'
           WHEN weight > 250 OR bulk > 250 THEN '2. Light (251g-1kg)'
           ELSE '1. Ultra-Light (<=250g)'
       END AS billable_weight_band
FROM (
    SELECT product_id, product_weight_g AS weight,
           product_length_cm * product_height_cm * product_width_cm / 5 AS bulk
    FROM products
)
