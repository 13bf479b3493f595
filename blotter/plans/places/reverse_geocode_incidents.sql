WITH cells AS (
    SELECT row_number() OVER () AS row_id, *
    FROM (
        SELECT report_no, lat, lon, 'area' AS column_name, area AS value,
               coalesce(area IN (SELECT prec FROM stations), false) AS is_usable
        FROM incidents WHERE is_located
        UNION ALL
        SELECT report_no, lat, lon, 'zip_code', zip_code, zip_code IS NOT NULL
        FROM incidents WHERE is_located
    )
), voters AS (
    SELECT seeker.row_id, donor.value,
           2 * 6371 * asin(sqrt(least(1, pow(sin(radians(donor.lat - seeker.lat) / 2), 2)
               + cos(radians(donor.lat)) * cos(radians(seeker.lat))
                 * pow(sin(radians(donor.lon - seeker.lon) / 2), 2)))) AS km
    FROM cells seeker JOIN cells donor USING (column_name)
    WHERE donor.is_usable AND NOT seeker.is_usable
), winners AS (
    SELECT row_id, value AS new_value, distance_km, count(*) AS votes
    FROM voters JOIN (SELECT row_id, min(km) AS distance_km FROM voters GROUP BY ALL) USING (row_id)
    WHERE km <= distance_km + 0.001
    GROUP BY row_id, value, distance_km
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY votes DESC, value) = 1
)
SELECT report_no, column_name, value AS old_value, new_value, distance_km,
       coalesce(votes, 0) AS support_count
FROM cells LEFT JOIN winners USING (row_id)
WHERE NOT is_usable
