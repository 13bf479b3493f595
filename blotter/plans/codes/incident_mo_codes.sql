WITH pieces AS (
    SELECT report_no, generate_subscripts(string_split(mocodes, ' '), 1)::INT AS piece_no,
           unnest(string_split(mocodes, ' ')) AS mo_code
    FROM incident_rows
), last_lines AS (
    SELECT * FROM mo_codes QUALIFY line_no = max(line_no) OVER (PARTITION BY mo_code)
)
SELECT pieces.*, CASE WHEN line_no IS NULL THEN 'Unknown' ELSE description END AS description
FROM pieces LEFT JOIN last_lines USING (mo_code)
