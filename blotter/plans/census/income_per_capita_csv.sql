WITH people AS (
    SELECT whole[1] AS zip_code, try_cast(whole[2] AS INT) AS population,
           try_cast(whole[3] AS INT) AS households
    FROM csv_rows
    WHERE dataset = 'zip_population'
), amounts AS (
    SELECT whole[1] AS zip_code,
           regexp_extract_all(',' || line_text, ',("(?:[^"\\]|\\.)*(?:"|$)|[^,]*)', 1)[3] AS field,
           trim(translate(field, '$,"', ''), ' ') AS amount,
           CASE WHEN regexp_full_match(amount, '[-+0-9.eE]+')
                THEN try_cast(amount AS DOUBLE) END AS income
    FROM csv_rows
    WHERE dataset = 'zip_income'
)
SELECT zip_code,
       CASE WHEN population > 0 THEN income * households / population ELSE 0 END
           AS income_per_capita
FROM people JOIN amounts USING (zip_code)
