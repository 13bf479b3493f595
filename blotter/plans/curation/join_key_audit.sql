WITH sides(join_name, key_value, is_left) AS (
    SELECT 'area', area::VARCHAR, true FROM incident_rows
    UNION ALL SELECT 'area', prec::VARCHAR, false FROM stations
    UNION ALL SELECT 'mo_code', unnest(string_split(mocodes, ' ')), true FROM incident_rows
    UNION ALL SELECT 'mo_code', mo_code, false FROM mo_codes
    UNION ALL SELECT 'zip_code', zip_code::VARCHAR, true FROM zip_population
    UNION ALL SELECT 'zip_code', zip_code::VARCHAR, false FROM zip_income
), counts AS (
    SELECT join_name, key_value, count(*) FILTER (is_left) AS left_rows,
           count(*) FILTER (NOT is_left) AS right_rows
    FROM sides
    GROUP BY join_name, key_value
)
SELECT join_name, key_value,
       CASE WHEN key_value IS NULL THEN 'null_key'
            WHEN right_rows = 0 THEN 'left_only'
            WHEN left_rows = 0 THEN 'right_only'
            WHEN right_rows > 1 OR (join_name = 'zip_code' AND left_rows > 1) THEN 'repeated'
       END AS problem,
       left_rows, right_rows
FROM counts
WHERE problem IS NOT NULL
