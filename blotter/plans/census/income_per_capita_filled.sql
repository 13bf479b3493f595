SELECT zip_code, coalesce(income_per_capita, 0) AS income_per_capita
FROM zip_pairs
ORDER BY zip_code
