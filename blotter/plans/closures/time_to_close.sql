WITH durations AS (
    SELECT area, closed_on IS NOT NULL AS closed,
           greatest(coalesce(closed_on, (SELECT max(changed_at)::DATE FROM updates))
                    - started_on, 0) AS days
    FROM (
        SELECT *, (SELECT min(changed_at)::DATE FROM updates u
                   WHERE u.report_no = c.report_no AND is_closing AND changed_at >= started_on)
                      AS closed_on
        FROM open_cases c
    )
), steps AS (
    SELECT area, days::INT AS days_open,
           (sum(count(*)) OVER (PARTITION BY area ORDER BY days DESC))::BIGINT AS at_risk,
           count(*) FILTER (closed) AS closed_cases
    FROM durations
    GROUP BY area, days
)
SELECT *, product(1 - closed_cases / at_risk) OVER (PARTITION BY area ORDER BY days_open)
              AS still_open
FROM steps
WHERE closed_cases > 0
