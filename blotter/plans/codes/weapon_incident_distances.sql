SELECT division, count(*) AS incidents_total, round(avg(km), 3) AS average_distance
FROM (
    SELECT division, km, unnest(string_split(mocodes, ' ')) AS mo_code
    FROM station_distances
    WHERE prec = area
) JOIN mo_codes USING (mo_code)
WHERE is_weapon
GROUP BY division
ORDER BY incidents_total DESC
