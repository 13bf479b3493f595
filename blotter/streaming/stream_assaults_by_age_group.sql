SELECT date_trunc('month', occurred_at)::DATE AS month_start, age_group, count(*) AS incident_count
FROM incidents
WHERE is_assault AND victim_age > 0
GROUP BY ALL
