WITH cut_offs AS (
    SELECT row_number() OVER () AS row_id, report_no, area, is_closed, days_after,
           reported_at + to_days(days_after) AS cut_off
    FROM incidents, (VALUES (30), (90), (365)) horizons(days_after)
    WHERE cut_off <= (SELECT max(changed_at) FROM updates)
), standings AS (
    SELECT area, days_after, withdrawn, coalesce(is_closing, is_closed) AS closed
    FROM cut_offs c LEFT JOIN updates u ON u.report_no = c.report_no AND changed_at <= cut_off
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT area, days_after, count(*) AS total_cases, count(*) FILTER (closed) AS closed_cases,
       closed_cases / total_cases * 100 AS closed_case_rate
FROM standings
WHERE withdrawn IS NOT TRUE
GROUP BY area, days_after
