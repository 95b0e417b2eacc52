-- uses: shipments, dim_geolocation
WITH points AS (
    SELECT zip_code_prefix,
           [cos(radians(latitude)) * cos(radians(longitude)),
            cos(radians(latitude)) * sin(radians(longitude)),
            sin(radians(latitude))] AS unit_vector
    FROM dim_geolocation
    WHERE latitude IS NOT NULL
),
measured AS (
    SELECT late, transit_days,
           2 * 6371 * asin(list_distance(origin.unit_vector, goal.unit_vector) / 2) AS km
    FROM shipments
    JOIN sellers USING (seller_id)
    LEFT JOIN points origin ON origin.zip_code_prefix = seller_zip_code_prefix
    LEFT JOIN points goal ON goal.zip_code_prefix = customer_zip_code_prefix
    WHERE known_customer
)
SELECT (floor(km / 250) * 250)::INT AS band_start_km, count(*) AS shipment_count,
       mean(km) AS avg_distance_km,
       count(*) FILTER (late) / count(*) AS late_pct,
       mean(round(transit_days * 24)) / 24 AS avg_transit_days
FROM measured
GROUP BY 1
