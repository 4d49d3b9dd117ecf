SELECT 'user_visit_action' AS table_name, count(*) AS row_count FROM user_visit_action
UNION ALL SELECT 'user_info', count(*) FROM user_info
UNION ALL SELECT 'product_info', count(*) FROM product_info
UNION ALL SELECT 'city_info', count(*) FROM city_info
