SELECT * FROM user_visit_action WHERE page_id IN (1, 2, 3, 4, 5, 6, 7)
