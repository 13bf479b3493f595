SELECT year, area, count(*) AS total_cases, count(*) FILTER (is_closed) AS closed_cases,
       sum(expectation) AS expected_closed,
       closed_cases / nullif(expected_closed, 0) AS closure_ratio
FROM (
    SELECT *, avg(is_closed::INT) OVER (PARTITION BY year, crime_desc) AS expectation
    FROM incidents
    WHERE year IS NOT NULL AND area IS NOT NULL
)
GROUP BY year, area
