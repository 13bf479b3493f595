WITH league AS (
    SELECT year, area, count(*) FILTER (is_closed) / count(*) * 100 AS closed_case_rate,
           (rank() OVER (PARTITION BY year ORDER BY closed_case_rate DESC))::INT AS ranking
    FROM incidents
    GROUP BY year, area
)
SELECT year, division AS precinct, closed_case_rate, ranking
FROM league JOIN stations ON prec = area
WHERE ranking <= 3
ORDER BY year NULLS FIRST, ranking
