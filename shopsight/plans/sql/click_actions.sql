SELECT * FROM user_visit_action
WHERE click_category_id IS NOT NULL AND click_category_id <> -1
