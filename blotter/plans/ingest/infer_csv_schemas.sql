WITH headers AS (
    SELECT file_name, header_no, unnest(f) AS header, generate_subscripts(f, 1)::INT AS column_no
    FROM (
        SELECT file_name, min(line_no) AS header_no, arg_min(f, line_no) AS f
        FROM csv_fields
        GROUP BY file_name
    )
), counts AS (
    SELECT h.file_name, column_no, header, count(f[column_no]) AS filled_count,
           filled_count - count(fractional[column_no]) AS text_count,
           bool_and(regexp_full_match(f[column_no], '[-+]?\d+')) AS all_whole
    FROM headers h LEFT JOIN csv_fields l ON l.file_name = h.file_name AND line_no > header_no
    GROUP BY h.file_name, column_no, header
)
SELECT file_name, column_no, header,
       CASE WHEN filled_count = 0 OR text_count > 0 THEN 'string'
            WHEN all_whole THEN 'integer'
            ELSE 'double' END AS inferred_type,
       filled_count, text_count
FROM counts
