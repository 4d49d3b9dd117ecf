SELECT * FROM user_visit_action
WHERE action_time >= '2025-03-05' AND action_time <= '2025-03-25'
