WITH marked AS (
    SELECT *, {'w': withdrawn, 's': status_desc} AS state,
           state IS DISTINCT FROM
               lag(state) OVER (PARTITION BY report_no ORDER BY changed_at, update_id) AS starts
    FROM updates
), numbered AS (
    SELECT *,
           sum(starts::INT) OVER (PARTITION BY report_no ORDER BY changed_at, update_id) AS period
    FROM marked
)
SELECT report_no, period::INT AS period_no, status_desc, withdrawn, min(changed_at) AS valid_from,
       lead(min(changed_at)) OVER (PARTITION BY report_no ORDER BY period) AS valid_to,
       count(*) AS update_count
FROM numbered
GROUP BY report_no, period, status_desc, withdrawn
