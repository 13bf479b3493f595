SELECT row_number() OVER (ORDER BY occurred_at, report_no, area NULLS LAST, victim_age NULLS LAST)
           AS row_no,
       report_no, occurred_at, area, victim_age, age_group
FROM incidents
WHERE is_assault AND occurred_at IS NOT NULL
