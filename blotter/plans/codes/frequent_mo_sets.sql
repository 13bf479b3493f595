WITH RECURSIVE coded AS (
    SELECT codes, count(*) OVER () AS total FROM incidents WHERE len(codes) > 0
), combinations AS (
    SELECT []::VARCHAR[] AS chosen, codes, total FROM coded
    UNION ALL
    SELECT list_append(chosen, code) AS longer, codes, total
    FROM (SELECT *, unnest(codes) AS code FROM combinations WHERE len(chosen) < 5)
    WHERE code > coalesce(chosen[-1], '')
    QUALIFY count(*) OVER (PARTITION BY longer) >= greatest(5, total / 1000)
)
SELECT array_to_string(chosen, ' ') AS mo_set, len(chosen)::INT AS set_size,
       count(*) AS incident_count, count(*) / total AS support
FROM combinations
WHERE len(chosen) > 0
GROUP BY chosen, total
