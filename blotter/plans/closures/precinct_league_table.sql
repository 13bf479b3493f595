SELECT year, area, count(*) AS total_cases, count(*) FILTER (is_closed) AS closed_cases,
       closed_cases / total_cases * 100 AS closed_case_rate,
       (rank() OVER (PARTITION BY year ORDER BY closed_case_rate DESC))::INT AS ranking,
       (row_number() OVER (PARTITION BY year ORDER BY closed_case_rate DESC, area))::INT AS place,
       count(status_desc) FILTER (is_closed) / total_cases * 100 AS strict_rate,
       (rank() OVER (PARTITION BY year ORDER BY strict_rate DESC))::INT AS strict_ranking
FROM incidents
WHERE year IS NOT NULL AND area IS NOT NULL
GROUP BY year, area
