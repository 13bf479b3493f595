SELECT year, area, count(*) AS total_cases, count(*) FILTER (is_closed) AS closed_cases,
       closed_cases / total_cases * 100 AS closed_case_rate,
       count(*) FILTER (source = 'incidents_new') AS added_cases
FROM incidents
WHERE year IS NOT NULL AND area IS NOT NULL
GROUP BY year, area
