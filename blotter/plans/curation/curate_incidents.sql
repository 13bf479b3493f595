SELECT report_no, year, occurred_at, reported_at::DATE AS reported_on, area, crime_desc,
       CASE WHEN victim_age > 0 THEN victim_age END AS victim_age, is_closed,
       CASE WHEN is_located THEN lat END AS lat, CASE WHEN is_located THEN lon END AS lon
FROM (SELECT DISTINCT * EXCLUDE (source, codes) FROM incidents)
WHERE occurred_at IS NOT NULL
