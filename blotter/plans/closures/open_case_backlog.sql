WITH spans AS (
    SELECT area, date_trunc('month', started_on) AS opened,
           (SELECT date_trunc('month', min(changed_at)) FROM updates u
            WHERE u.report_no = c.report_no AND (is_closing OR withdrawn)
              AND changed_at >= started_on) AS ended
    FROM open_cases c
)
SELECT area, month::DATE AS month_start,
       count(*) FILTER (opened = month) AS opened_cases,
       count(*) FILTER (ended = month) AS ended_cases,
       count(*) FILTER (opened <= month AND (ended IS NULL OR ended > month)) AS open_cases
FROM spans, range(DATE '2010-01-01', DATE '2026-01-01', INTERVAL 1 MONTH) months(month)
GROUP BY area, month
