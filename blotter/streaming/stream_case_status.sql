SELECT report_no, update_id, changed_at, status_desc, withdrawn,
       count(*) OVER (PARTITION BY report_no) AS update_count,
       min(changed_at) OVER (PARTITION BY report_no) AS first_changed_at
FROM updates
QUALIFY row_number() OVER (PARTITION BY report_no ORDER BY changed_at DESC, update_id DESC) = 1
