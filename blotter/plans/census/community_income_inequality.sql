WITH codes AS (
    SELECT community, population::DOUBLE AS p, income_per_capita AS x
    FROM zip_profiles
    WHERE households > 0 AND income > 0
), communities AS (
    SELECT community, count(*) AS zip_count, sum(p)::BIGINT AS population,
           sum(p * x) / sum(p) AS income_per_capita
    FROM codes
    GROUP BY community
), differences AS (
    SELECT a.community, sum(a.p * b.p * abs(a.x - b.x)) AS total
    FROM codes a JOIN codes b ON a.community IS NOT DISTINCT FROM b.community
    GROUP BY a.community
)
SELECT c.*, round(total / (2 * pow(population, 2) * income_per_capita), 6) AS gini
FROM communities c JOIN differences d ON c.community IS NOT DISTINCT FROM d.community
