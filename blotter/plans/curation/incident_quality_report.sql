WITH counts AS (
    SELECT source, count(report_no) AS total_rows,
           count(report_no) FILTER (occurred_at IS NULL) AS bad_date,
           count(report_no) FILTER ((area IN (SELECT prec FROM stations)) IS NOT TRUE)
               AS no_station,
           count(report_no) FILTER (crime_desc IS NULL) AS no_offence,
           count(report_no) FILTER (age_group = 'Unknown') AS no_age,
           count(report_no) FILTER (status_desc IS NULL) AS no_status,
           count(report_no) FILTER (len(codes) = 0) AS no_codes,
           count(report_no) FILTER ((lat <> 0 AND lon <> 0) IS NOT TRUE) AS no_position,
           count(report_no)
               FILTER (is_closed AND lower(trim(status_desc, ' ')) IN ('unk', 'invest cont'))
               AS missed_open,
           count(report_no) FILTER (versions > 1) AS repeated_report
    FROM (VALUES ('incidents_old'), ('incidents_new')) eras(source)
    LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY report_no) AS versions FROM incidents)
        USING (source)
    GROUP BY source
)
SELECT source, rule_name, failed_rows, total_rows
FROM counts UNPIVOT (failed_rows FOR rule_name IN (COLUMNS(* EXCLUDE (source, total_rows))))
