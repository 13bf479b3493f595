WITH codes AS (
    SELECT 10 * (row_number() OVER (ORDER BY income_per_capita, zip_code) - 1)
               // count(*) OVER () + 1 AS decile,
           population AS residents, count(report_no) AS total, count(*) FILTER (is_closed) AS closed
    FROM zip_profiles LEFT JOIN incidents USING (zip_code)
    WHERE income_per_capita IS NOT NULL
    GROUP BY zip_code, population, income_per_capita
)
SELECT decile::INT AS decile, count(*) AS zip_count, sum(residents)::BIGINT AS population,
       sum(total)::BIGINT AS incident_count,
       incident_count / population * 1000 AS incidents_per_1000,
       sum(closed) / nullif(incident_count, 0) * 100 AS closed_case_rate
FROM codes
GROUP BY decile
