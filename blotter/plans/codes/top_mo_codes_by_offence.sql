WITH ranked AS (
    SELECT crime_desc, mo_code, count(*) AS incident_count,
           (rank() OVER (PARTITION BY crime_desc ORDER BY incident_count DESC))::INT AS ranking
    FROM (SELECT crime_desc, unnest(codes) AS mo_code FROM incidents WHERE crime_desc IS NOT NULL)
    GROUP BY crime_desc, mo_code
)
SELECT crime_desc, mo_code,
       coalesce((SELECT arg_max(description, line_no) FROM mo_codes m
                 WHERE m.mo_code = r.mo_code AND description IS NOT NULL),
                'Unknown') AS description,
       incident_count,
       incident_count / (SELECT count(*) FROM incident_rows i WHERE i.crime_desc = r.crime_desc)
           AS offence_share,
       ranking
FROM ranked r
WHERE ranking <= 3
