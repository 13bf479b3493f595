WITH uses AS (
    SELECT row_id, unnest(codes) AS code
    FROM (SELECT row_number() OVER () AS row_id, codes FROM incidents)
), counted AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY code) AS n FROM uses
)
SELECT a.code AS code_a, b.code AS code_b, count(*) AS pair_count, a.n AS count_a, b.n AS count_b,
       count(*) * (SELECT count(DISTINCT row_id) FROM counted) / (a.n * b.n) AS lift
FROM counted a JOIN counted b ON a.row_id = b.row_id AND a.code < b.code
GROUP BY a.code, b.code, a.n, b.n
