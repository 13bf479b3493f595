WITH gaps AS (
    SELECT place, occurred_at, report_no,
           occurred_at > lag(occurred_at) OVER (PARTITION BY place ORDER BY occurred_at)
                         + INTERVAL 168 HOUR AS after_gap
    FROM incidents
    WHERE place IS NOT NULL AND occurred_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY place ORDER BY occurred_at) AS episode
    FROM gaps
)
SELECT place AS address, min(occurred_at) AS first_at, max(occurred_at) AS last_at,
       count(DISTINCT report_no) AS report_count
FROM numbered
GROUP BY place, episode
HAVING report_count >= 3
