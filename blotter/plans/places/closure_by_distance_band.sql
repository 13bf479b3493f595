SELECT band_km, count(*) AS total_cases, count(*) FILTER (is_closed) AS closed_cases,
       closed_cases / total_cases * 100 AS closed_case_rate,
       sum(total_cases) OVER (ORDER BY band_km) / sum(total_cases) OVER () AS covered_share
FROM (
    SELECT is_closed, least(floor(min(km)), 10)::INT AS band_km
    FROM station_distances
    WHERE is_located AND prec = area AND km IS NOT NULL
    GROUP BY row_id, is_closed
)
GROUP BY band_km
