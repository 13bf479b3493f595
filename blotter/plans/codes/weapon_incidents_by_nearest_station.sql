SELECT division, count(*) AS incident_count,
       count(*) FILTER ((area = prec) IS NOT TRUE) AS other_area_count,
       round(avg(km), 3) AS average_distance
FROM (
    SELECT division, area, prec, km
    FROM station_distances
    WHERE is_located AND km IS NOT NULL
      AND list_has_any(codes, (SELECT list(mo_code) FROM mo_codes WHERE is_weapon))
    QUALIFY 1 = row_number() OVER (
        PARTITION BY row_id ORDER BY km, prec NULLS LAST, division NULLS LAST
    )
)
GROUP BY division
