SELECT report_no, reported_at, source, status_desc, area, victim_age,
       count(*) OVER (PARTITION BY report_no) AS row_count
FROM incidents
QUALIFY 1 = row_number() OVER (
    PARTITION BY report_no
    ORDER BY reported_at DESC NULLS LAST, source = 'incidents_new' DESC,
             status_desc DESC NULLS LAST, area DESC NULLS LAST, victim_age DESC NULLS LAST
)
