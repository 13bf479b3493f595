SELECT grouping(year, area, crime_desc)::INT AS total_level, year, area, crime_desc,
       count(*) AS total_cases, count(*) FILTER (is_closed) AS closed_cases,
       closed_cases / total_cases * 100 AS closed_case_rate
FROM incidents
GROUP BY CUBE (year, area, crime_desc)
HAVING count(*) > 0
