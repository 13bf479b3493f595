WITH counts AS (
    SELECT column_name, value_text, count(*) FILTER (source = 'incidents_old') AS old_count,
           count(*) FILTER (source = 'incidents_new') AS new_count
    FROM (
        SELECT source, unnest(['crime_desc', 'status_desc', 'area', 'victim_age']) AS column_name,
               unnest([crime_desc, status_desc, area::VARCHAR, victim_age::VARCHAR]) AS value_text
        FROM incident_rows
    )
    GROUP BY column_name, value_text
), shares AS (
    SELECT *, old_count / (SELECT nullif(count(*), 0) FROM incidents_old) AS old_share,
           new_count / (SELECT nullif(count(*), 0) FROM incidents_new) AS new_share
    FROM counts
)
SELECT *, sum(abs(old_share - new_share)) OVER (PARTITION BY column_name) / 2 AS column_drift
FROM shares
