SELECT DISTINCT update_id, reported_at, report_no, changed_at, u.status_desc
FROM incidents JOIN updates u USING (report_no)
WHERE NOT is_closed AND is_closing
  AND changed_at >= reported_at AND changed_at < reported_at + INTERVAL 168 HOUR
