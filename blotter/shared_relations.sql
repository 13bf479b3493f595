-- Relations that the jobs' DuckDB statements share. DuckDB evaluates only those that are used.
WITH incident_rows AS (
    SELECT *, 'incidents_old' AS source FROM incidents_old
    UNION ALL
    SELECT *, 'incidents_new' FROM incidents_new
), incidents AS (
    SELECT * EXCLUDE (shape),
           CASE WHEN regexp_full_match(date_occ, shape)
                THEN try_strptime(upper(date_occ), '%m/%d/%Y %I:%M:%S %p') END AS occurred_at,
           CASE WHEN regexp_full_match(date_rptd, shape)
                THEN try_strptime(upper(date_rptd), '%m/%d/%Y %I:%M:%S %p') END AS reported_at,
           year(occurred_at)::INT AS year,
           coalesce(status_desc NOT IN ('UNK', 'Invest Cont'), true) AS is_closed,
           coalesce(contains(crime_desc, 'AGGRAVATED ASSAULT'), false) AS is_assault,
           coalesce(lat <> 0 AND lon <> 0 AND abs(lat) <= 90 AND abs(lon) <= 180, false)
               AS is_located,
           CASE WHEN victim_age > 64 THEN 'Elderly'
                WHEN victim_age > 24 THEN 'Adults'
                WHEN victim_age > 17 THEN 'Young Adults'
                WHEN victim_age > 0 THEN 'Kids'
                ELSE 'Unknown' END AS age_group,
           list_distinct(regexp_extract_all(coalesce(mocodes, ''), '[^ ]+')) AS codes,
           nullif(upper(regexp_replace(trim(address, ' '), ' +', ' ', 'g')), '') AS place
    FROM incident_rows,
         (SELECT '(?i)\d\d/\d\d/([1-9]\d{3}|0[1-9]\d\d|00[1-9]\d|000[1-9]) '
                 || '(0[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AP]M' AS shape)
), updates AS (
    SELECT DISTINCT update_id, report_no, status_desc, withdrawn,
           make_timestamp(epoch_us(changed_at)) AS changed_at,
           make_timestamp(epoch_us(received_at)) AS received_at,
           NOT withdrawn AND coalesce(status_desc NOT IN ('UNK', 'Invest Cont'), true) AS is_closing
    FROM case_updates
), open_cases AS (
    SELECT report_no, min(area) AS area, min(reported_at)::DATE AS started_on
    FROM incidents
    WHERE NOT is_closed AND reported_at IS NOT NULL
    GROUP BY report_no
), mo_codes AS (
    SELECT line_no,
           split_part(line_text, ' ', 1) AS mo_code,
           CASE WHEN contains(line_text, ' ')
                THEN substr(line_text, strpos(line_text, ' ') + 1) END AS description,
           coalesce(regexp_matches(lower(description), 'gun|weapon'), false) AS is_weapon
    FROM mo_lines
), station_distances AS (
    SELECT i.*, s.*,
           pow(sin(radians(station_lat - lat) / 2), 2) + cos(radians(lat))
               * cos(radians(station_lat)) * pow(sin(radians(station_lon - lon) / 2), 2) AS h,
           2 * 6371 * asin(sqrt(CASE WHEN h > 1 THEN 1 WHEN h < 0 THEN 0 ELSE h END)) AS km
    FROM (SELECT *, row_number() OVER () AS row_id FROM incidents WHERE lat <> 0 AND lon <> 0) i,
         stations s
), grid_cells AS (
    SELECT floor(lat * 100)::INT AS cell_y, floor(lon * 100)::INT AS cell_x,
           count(*) AS incident_count
    FROM incidents
    WHERE is_located
    GROUP BY ALL
), zip_amounts AS (
    SELECT zip_code, community,
           CASE WHEN regexp_full_match(amount, '[-+0-9.eE]+')
                THEN try_cast(amount AS DOUBLE) END AS income
    FROM (SELECT *, trim(translate(income_text, '$,', ''), ' ') AS amount FROM zip_income)
), zip_pairs AS (
    SELECT zip_code, population,
           CASE WHEN population > 0 THEN income * households / population ELSE 0 END
               AS income_per_capita
    FROM zip_population JOIN zip_amounts USING (zip_code)
), zip_profiles AS (
    SELECT zip_code, max(population) AS population, max(households) AS households,
           max(income) AS income, max(community) AS community,
           max(income) * max(households) / max(population) AS income_per_capita
    FROM zip_population LEFT JOIN zip_amounts USING (zip_code)
    WHERE zip_code IS NOT NULL
    GROUP BY zip_code
    HAVING max(population) > 0
), csv_fields AS (
    SELECT *,
           regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*(?:"[^,]*|$)|[^,]*)', 1) AS raw,
           [nullif(CASE WHEN starts_with(r, '"')
                        THEN replace(regexp_replace(r, '^"((?:[^"]|"")*)"?', '\1'), '""', '"')
                        ELSE r END, '') FOR r IN raw] AS f,
           [CASE WHEN regexp_full_match(v, '[-+]?\d+') THEN try_cast(v AS BIGINT) END
            FOR v IN f] AS whole,
           [CASE WHEN regexp_full_match(v, '[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?')
                 THEN v::DOUBLE END FOR v IN f] AS fractional
    FROM csv_lines
    WHERE regexp_matches(line_text, '[^\x00-\x20]')
), csv_rows AS (
    SELECT * FROM csv_fields QUALIFY line_no > min(line_no) OVER (PARTITION BY dataset, file_name)
), delivered_incidents AS (
    SELECT dataset, file_name, line_no, len(f) AS field_count,
           whole[1] AS report_no, f[2] AS date_rptd, f[3] AS date_occ, whole[4] AS area,
           f[5] AS crime_desc, try_cast(whole[6] AS INT) AS victim_age, f[7] AS status_desc,
           f[8] AS mocodes, f[9] AS address, whole[10] AS zip_code,
           fractional[11] AS lat, fractional[12] AS lon
    FROM csv_rows
    WHERE dataset IN ('incidents_old', 'incidents_new')
)
