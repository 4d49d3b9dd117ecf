SELECT date, count(DISTINCT user_id) AS users, count(*) AS actions
FROM user_visit_action GROUP BY date
