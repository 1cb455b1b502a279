WITH points AS (
    SELECT zip_code_prefix,
           [cos(radians(lat)) * cos(radians(lng)), cos(radians(lat)) * sin(radians(lng)),
            sin(radians(lat))] AS point
    FROM load_dim_geography
    WHERE lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180
), chords AS (
    SELECT l.*, list_distance(a.point, b.point) AS chord
    FROM sold_lines l
    LEFT JOIN points a ON a.zip_code_prefix = as_trimmed(l.seller_zip_code_prefix)
    LEFT JOIN points b ON b.zip_code_prefix = l.customer_zip_code_prefix
), distances AS (
    SELECT *, 2 * 6371 * asin(if(chord > 2, 1, chord / 2)) AS km FROM chords
)
SELECT coalesce(floor(km / 250) * 250, -1)::INTEGER AS band_km, count(*) AS line_items,
       avg(km) AS avg_distance_km, avg(freight_value) AS avg_freight,
       avg(delivery_days) AS avg_delivery_days, avg(is_late::INTEGER) AS late_share
FROM distances
GROUP BY ALL
