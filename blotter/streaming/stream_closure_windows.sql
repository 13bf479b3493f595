SELECT changed_at::DATE - back::INT AS window_start, count(*) AS update_count,
       count(*) FILTER (is_closing) AS closing_count, count(*) FILTER (withdrawn) AS withdrawn_count
FROM updates, range(7) steps(back)
WHERE received_at <= changed_at + INTERVAL 168 HOUR
GROUP BY window_start
