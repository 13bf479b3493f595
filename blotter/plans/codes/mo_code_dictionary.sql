SELECT line_no, mo_code, description, is_weapon, count(piece) AS use_count
FROM mo_codes
LEFT JOIN (SELECT unnest(string_split(mocodes, ' ')) AS piece FROM incident_rows) ON piece = mo_code
GROUP BY line_no, mo_code, description, is_weapon
