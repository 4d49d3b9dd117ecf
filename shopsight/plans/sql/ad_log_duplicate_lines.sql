SELECT value, count(*) AS copies, min(log_offset) AS first_offset, max(log_offset) AS last_offset
FROM ad_click_log GROUP BY value HAVING count(*) >= 2
