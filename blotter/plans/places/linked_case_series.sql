WITH RECURSIVE events AS (
    SELECT report_no, crime_desc, occurred_at, lat, lon, codes
    FROM incidents
    WHERE is_located AND len(codes) >= 3
), links AS (
    SELECT DISTINCT a.report_no, b.report_no AS linked
    FROM events a
    JOIN events b ON b.crime_desc = a.crime_desc AND b.report_no <> a.report_no
        AND b.occurred_at >= a.occurred_at - INTERVAL 336 HOUR
        AND b.occurred_at <= a.occurred_at + INTERVAL 336 HOUR
    WHERE len(list_intersect(a.codes, b.codes)) >= 3
      AND pow(sin(radians(b.lat - a.lat) / 2), 2)
          + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)
          <= pow(sin(0.5 / 6371 / 2), 2)
), reachable AS (
    SELECT report_no AS origin, report_no FROM links
    UNION
    SELECT origin, linked FROM reachable JOIN links USING (report_no) WHERE origin < linked
)
SELECT report_no, min(origin) AS series_id, count(*) OVER (PARTITION BY series_id) AS series_size
FROM reachable
GROUP BY report_no
