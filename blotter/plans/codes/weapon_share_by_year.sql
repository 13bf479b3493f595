SELECT year, area, count(*) AS incident_count, count(*) FILTER (weapons >= 1) AS weapon_count,
       count(*) FILTER (weapons >= 2) AS multi_weapon_count,
       weapon_count / incident_count * 100 AS weapon_rate
FROM (
    SELECT year, area,
           len(list_intersect(codes, (SELECT list(mo_code) FROM mo_codes WHERE is_weapon)))
               AS weapons
    FROM incidents
    WHERE year IS NOT NULL
)
GROUP BY year, area
