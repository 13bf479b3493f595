WITH strays AS (
    SELECT row_id, report_no, area, lat, lon, min(km) AS distance_km
    FROM station_distances
    WHERE prec = area AND km IS NOT NULL
    GROUP BY row_id, report_no, area, lat, lon, is_located
    HAVING distance_km > 50 OR NOT is_located
), candidates AS (
    SELECT strays.*,
           lat_sign * CASE WHEN swapped THEN lon ELSE lat END AS y,
           lon_sign * CASE WHEN swapped THEN lat ELSE lon END AS x,
           pow(sin(radians(station_lat - y) / 2), 2) + cos(radians(y)) * cos(radians(station_lat))
               * pow(sin(radians(station_lon - x) / 2), 2) AS h,
           2 * 6371 * asin(sqrt(least(abs(h), 1))) AS km,
           km <= 50 AND abs(y) <= 90 AND abs(x) <= 180 AS fits
    FROM strays
    JOIN stations ON prec = area AND station_lat IS NOT NULL AND station_lon IS NOT NULL,
         (VALUES (false), (true)) swaps(swapped),
         (VALUES (1), (-1)) lat_signs(lat_sign),
         (VALUES (1), (-1)) lon_signs(lon_sign)
)
SELECT report_no, area, lat, lon, distance_km,
       first(y ORDER BY km, y, x) FILTER (fits) AS repaired_lat,
       first(x ORDER BY km, y, x) FILTER (fits) AS repaired_lon,
       min(km) FILTER (fits) AS repaired_km
FROM candidates
GROUP BY row_id, report_no, area, lat, lon, distance_km
