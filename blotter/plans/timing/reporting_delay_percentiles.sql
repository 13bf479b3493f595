SELECT crime_desc, n AS incident_count, delays[(50 * n + 99) // 100] AS median_days,
       delays[(90 * n + 99) // 100] AS p90_days, delays[(99 * n + 99) // 100] AS p99_days,
       delays[n] AS max_days, later_year_count
FROM (
    SELECT crime_desc, count(*) AS n,
           list_sort(list((reported_at::DATE - occurred_at::DATE)::INT)) AS delays,
           count(*) FILTER (year(reported_at) > year) AS later_year_count
    FROM incidents
    WHERE reported_at::DATE >= occurred_at::DATE
    GROUP BY crime_desc
)
