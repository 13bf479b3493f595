WITH league AS (
    SELECT year, area, count(*) FILTER (is_closed) / count(*) * 100 AS closed_case_rate,
           row_number() OVER (PARTITION BY year ORDER BY closed_case_rate DESC, area NULLS LAST)
               AS ranking
    FROM incidents
    WHERE year IS NOT NULL
    GROUP BY year, area
)
SELECT year, CASE WHEN count(prec) = 0 THEN 'Unknown' ELSE max(division) END AS precinct,
       closed_case_rate, ranking::INT AS ranking
FROM league LEFT JOIN stations ON prec = area
WHERE ranking <= 3
GROUP BY year, closed_case_rate, ranking
ORDER BY year, ranking
