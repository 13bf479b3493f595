WITH deciding AS (
    SELECT *
    FROM updates
    QUALIFY row_number() OVER (PARTITION BY report_no ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT report_no, area,
       CASE WHEN update_id IS NULL THEN i.status_desc ELSE d.status_desc END AS status_desc,
       changed_at
FROM incident_rows i LEFT JOIN deciding d USING (report_no)
WHERE withdrawn IS NOT TRUE
