SELECT date, count(*) AS row_count FROM user_visit_action GROUP BY date
