SELECT zip_code, population, income_per_capita, count(report_no) AS incident_count,
       count(*) FILTER (is_assault) AS assault_count,
       incident_count / population * 1000 AS incidents_per_1000
FROM zip_profiles LEFT JOIN incidents USING (zip_code)
GROUP BY zip_code, population, income_per_capita
