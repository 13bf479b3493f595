WITH usual AS (
    SELECT place, lat, lon, count(*) AS support
    FROM incidents
    WHERE is_located
    GROUP BY place, lat, lon
    QUALIFY row_number() OVER (PARTITION BY place ORDER BY support DESC, lat, lon) = 1
)
SELECT report_no, place AS address, usual.lat, usual.lon, coalesce(support, 0) AS support_count
FROM incidents LEFT JOIN usual USING (place)
WHERE NOT is_located
