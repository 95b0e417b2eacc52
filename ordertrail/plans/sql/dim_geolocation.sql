WITH places(zip_code_prefix, lat, lng, city, state) AS (FROM geolocation),
points AS (
    SELECT DISTINCT zip_code_prefix, lat, lng FROM places WHERE abs(lat) <= 90 AND abs(lng) <= 180
)
SELECT zip_code_prefix, count(lat) AS point_count,
       median(lat) AS latitude, median(lng) AS longitude,
       (SELECT city FROM places p WHERE p.zip_code_prefix = z.zip_code_prefix AND city IS NOT NULL
        GROUP BY city ORDER BY count(*) DESC, city LIMIT 1) AS city,
       (SELECT state FROM places p WHERE p.zip_code_prefix = z.zip_code_prefix AND state IS NOT NULL
        GROUP BY state ORDER BY count(*) DESC, state LIMIT 1) AS state
FROM (SELECT DISTINCT zip_code_prefix FROM places) z LEFT JOIN points USING (zip_code_prefix)
GROUP BY z.zip_code_prefix
