WITH starts AS (
    SELECT *, CASE WHEN withdrawn THEN 'Withdrawn' ELSE status_desc END AS status
    FROM updates
    WINDOW report AS (PARTITION BY report_no ORDER BY changed_at, update_id)
    QUALIFY row_number() OVER report = 1 OR status IS DISTINCT FROM lag(status) OVER report
), moves AS (
    SELECT status AS from_status, lead(status) OVER report AS to_status,
           (epoch(lead(changed_at) OVER report) - epoch(changed_at)) / 86400 AS days
    FROM starts
    WINDOW report AS (PARTITION BY report_no ORDER BY changed_at, update_id)
)
SELECT from_status, to_status, count(*) AS transition_count, avg(days) AS mean_days,
       count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS from_share
FROM moves
WHERE days IS NOT NULL
GROUP BY from_status, to_status
