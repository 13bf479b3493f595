WITH events AS (
    SELECT row_number() OVER () AS row_id, report_no, crime_desc, occurred_at, lat, lon
    FROM incidents
    WHERE is_located
)
SELECT a.report_no, a.occurred_at, count(DISTINCT b.report_no) AS earlier_reports,
       first(b.report_no ORDER BY b.occurred_at DESC, b.report_no) AS last_report_no
FROM events a
JOIN events b ON b.crime_desc = a.crime_desc AND b.report_no <> a.report_no
    AND b.occurred_at < a.occurred_at AND b.occurred_at >= a.occurred_at - INTERVAL 168 HOUR
WHERE pow(sin(radians(b.lat - a.lat) / 2), 2)
      + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)
      <= pow(sin(0.25 / 6371 / 2), 2)
GROUP BY a.row_id, a.report_no, a.occurred_at
