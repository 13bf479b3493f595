SELECT age_group, count(*) AS incident_count
FROM incidents
WHERE is_assault AND victim_age > 0
GROUP BY age_group
ORDER BY incident_count DESC
