SELECT page_id, count(*) AS visit_count FROM user_visit_action GROUP BY page_id
