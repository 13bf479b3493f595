SELECT year, count(*)::INT AS area_count,
       string_agg(coalesce(area::VARCHAR, 'null') || ':' || closed || '/' || total, ','
                  ORDER BY closed / total DESC, area NULLS LAST) AS rates
FROM (
    SELECT year, area, count(*) AS total, count(*) FILTER (is_closed) AS closed
    FROM incidents
    WHERE year IS NOT NULL
    GROUP BY year, area
)
GROUP BY year
