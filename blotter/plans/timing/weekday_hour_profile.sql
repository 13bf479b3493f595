SELECT area, weekday_no::INT AS weekday_no, hour_no::INT AS hour_no,
       count(*) FILTER (hit) AS incident_count,
       count(*) FILTER (hit AND is_assault) AS assault_count,
       incident_count / count(*) AS week_share
FROM (
    SELECT *, isodow(occurred_at) = weekday_no AND hour(occurred_at) = hour_no AS hit
    FROM incidents, range(1, 8) weekdays(weekday_no), range(24) hours(hour_no)
    WHERE occurred_at IS NOT NULL AND area IS NOT NULL
)
GROUP BY area, weekday_no, hour_no
