WITH bad_times(report_no, column_name, filed_text) AS (
    SELECT report_no, 'date_occ', date_occ FROM incidents WHERE occurred_at IS NULL
    UNION ALL
    SELECT report_no, 'date_rptd', date_rptd FROM incidents WHERE reported_at IS NULL
), readings AS (
    SELECT * EXCLUDE (text), coalesce(
               try_strptime(text, ['%m/%d/%Y %I:%M:%S %p', '%Y-%m-%dT%H:%M:%S', '%m/%d/%Y']),
               CASE WHEN regexp_matches(text, ' ((1[3-9]|2[0-3]):\S* PM|00?:\S* AM)$')
                    THEN try_strptime(text[:-4], '%m/%d/%Y %H:%M:%S') END) AS time
    FROM (SELECT *, upper(trim(filed_text, ' ')) AS text FROM bad_times)
), proposals AS (
    SELECT * EXCLUDE (time), strftime(time, '%m/%d/%Y %I:%M:%S %p') AS repaired_text
    FROM readings
    WHERE year(time) >= 1000
    UNION ALL
    SELECT report_no, 'mocodes', mocodes,
           array_to_string([CASE WHEN regexp_full_match(code, '\d{1,3}') THEN lpad(code, 4, '0')
                                 ELSE code END
                            FOR code IN regexp_extract_all(mocodes, '[^ ,]+')], ' ')
    FROM incidents
    UNION ALL
    SELECT report_no, 'status_desc', status_desc, intended
    FROM incidents
    JOIN (VALUES ('UNK'), ('Invest Cont')) statuses(intended)
        ON lower(trim(status_desc, ' ')) = lower(intended)
)
SELECT * FROM proposals WHERE repaired_text <> filed_text
