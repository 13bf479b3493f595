SELECT dataset,
       CASE WHEN strftime(parsed, '%m/%d/%Y %I:%M:%S %p') = upper(date_occ) AND year(parsed) > 0
            THEN year(parsed)::INT END AS year,
       count(*) AS row_count, count(DISTINCT report_no) AS report_count,
       count(*) FILTER (contains(crime_desc, 'AGGRAVATED ASSAULT')) AS assault_count
FROM (
    SELECT *, try_strptime(upper(date_occ), '%m/%d/%Y %I:%M:%S %p') AS parsed
    FROM delivered_incidents
)
GROUP BY ALL
