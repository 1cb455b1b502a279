WITH positions AS (
    SELECT as_text(geolocation_zip_code_prefix) AS zip_code_prefix,
           as_text(geolocation_city) AS city, as_text(geolocation_state) AS state,
           as_double(geolocation_lat) AS lat, as_double(geolocation_lng) AS lng
    FROM raw_geolocation
), counted AS (
    SELECT *, count(city) OVER (PARTITION BY zip_code_prefix, city) AS same_city,
           count(state) OVER (PARTITION BY zip_code_prefix, state) AS same_state
    FROM positions
    WHERE zip_code_prefix IS NOT NULL
)
SELECT zip_code_prefix,
       first(city ORDER BY same_city DESC, city) AS city,
       first(state ORDER BY same_state DESC, state) AS state,
       avg(lat) AS lat, avg(lng) AS lng
FROM counted
GROUP BY zip_code_prefix
