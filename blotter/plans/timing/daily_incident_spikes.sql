WITH daily AS (
    SELECT area, occurred_at::DATE AS day, count(*) AS n
    FROM incidents
    WHERE occurred_at IS NOT NULL AND area IS NOT NULL
    GROUP BY ALL
)
SELECT d.area, d.day AS occurred_on, d.n AS incident_count,
       avg(coalesce(e.n, 0)) AS baseline_mean, stddev_pop(coalesce(e.n, 0)) AS baseline_sd
FROM daily d
CROSS JOIN range(1, 29) steps(back)
LEFT JOIN daily e ON e.area = d.area AND e.day = d.day - back::INT
WHERE d.n >= 3
GROUP BY d.area, d.day, d.n
HAVING d.n > baseline_mean + 3 * baseline_sd + 1e-9
