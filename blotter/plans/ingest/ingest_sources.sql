-- One letter per column: Text, Long, Int or Double.
WITH layouts(table_name, types) AS (
    VALUES ('incidents_old', 'LTTLTITTTLDD'), ('incidents_new', 'LTTLTITTTLDD'),
           ('stations', 'LTDD'), ('zip_population', 'LIID'), ('zip_income', 'LTT'),
           ('mo_codes', 'TT')
), columns AS (
    SELECT *, unnest(generate_series(1, len(types)))::INT AS column_no FROM layouts
), lines AS (
    SELECT dataset, f, whole, fractional FROM csv_rows WHERE dataset <> 'mo_codes'
    UNION ALL
    SELECT 'mo_codes', [mo_code, description], NULL, NULL FROM mo_codes
), cells AS (
    SELECT table_name, column_no, dataset,
           CASE types[column_no]
               WHEN 'T' THEN f[column_no]
               WHEN 'L' THEN whole[column_no]::VARCHAR
               WHEN 'I' THEN try_cast(whole[column_no] AS INT)::VARCHAR
               ELSE (fractional[column_no] + 0.0)::VARCHAR
           END AS value
    FROM columns LEFT JOIN lines ON dataset = table_name
)
SELECT table_name, column_no, count(dataset) AS row_count, count(value) AS filled_count,
       count(DISTINCT value) AS distinct_count
FROM cells
GROUP BY table_name, column_no
