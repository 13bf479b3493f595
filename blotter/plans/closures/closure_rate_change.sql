WITH counts AS (
    SELECT area, year, count(*) AS total, count(*) FILTER (is_closed) AS closed
    FROM incidents
    WHERE year IS NOT NULL AND area IS NOT NULL
    GROUP BY area, year
)
SELECT area, year, total AS total_cases, closed / total * 100 AS closed_case_rate,
       closed / total * 100 - (SELECT e.closed / e.total * 100 FROM counts e
                               WHERE e.area = c.area AND e.year = c.year - 1) AS rate_change,
       (SELECT sum(e.closed) / sum(e.total) * 100 FROM counts e
        WHERE e.area = c.area AND e.year BETWEEN c.year - 2 AND c.year) AS three_year_rate
FROM counts c
