SELECT file_name, line_no,
       CASE WHEN len(f) <> 12 OR regexp_full_match(raw[-1], '"([^"]|"")*') THEN 'field_count'
            WHEN f[1] IS NULL THEN 'missing_report_no'
            WHEN list_count(list_select(f, [1, 4, 6, 10, 11, 12]))
                 > list_count([report_no, area, victim_age, zip_code, lat, lon]) THEN 'bad_number'
            WHEN contains(date_occ, '/0000')
                 OR (strftime(try_strptime(upper(date_occ), '%m/%d/%Y %I:%M:%S %p'),
                              '%m/%d/%Y %I:%M:%S %p') = upper(date_occ)) IS NOT TRUE THEN 'bad_date'
       END AS reason,
       line_text
FROM delivered_incidents JOIN csv_rows USING (dataset, file_name, line_no)
WHERE reason IS NOT NULL
