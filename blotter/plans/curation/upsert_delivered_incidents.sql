WITH last_lines AS (
    SELECT *
    FROM delivered_incidents
    WHERE field_count = 12 AND report_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY report_no ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT report_no, area, victim_age, status_desc,
       CASE WHEN report_no IN (SELECT report_no FROM incident_rows) THEN 'replaced'
            ELSE 'inserted' END AS outcome
FROM last_lines
UNION ALL
SELECT report_no, area, victim_age, status_desc, 'kept'
FROM incident_rows ANTI JOIN last_lines USING (report_no)
