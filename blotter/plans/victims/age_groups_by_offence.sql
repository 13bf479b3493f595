SELECT crime_desc,
       count(*) FILTER (age_group = 'Kids') AS kids,
       count(*) FILTER (age_group = 'Young Adults') AS young_adults,
       count(*) FILTER (age_group = 'Adults') AS adults,
       count(*) FILTER (age_group = 'Elderly') AS elderly,
       count(*) FILTER (age_group = 'Unknown') AS unknown_age,
       count(*) AS incident_count,
       median(victim_age::DOUBLE) FILTER (victim_age > 0) AS median_age
FROM incidents
GROUP BY crime_desc
