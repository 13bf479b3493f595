SELECT (row_number() OVER (ORDER BY income_per_capita DESC, zip_code))::INT AS place,
       zip_code, income_per_capita
FROM zip_pairs
WHERE population > 0 AND income_per_capita IS NOT NULL
QUALIFY place <= 20
