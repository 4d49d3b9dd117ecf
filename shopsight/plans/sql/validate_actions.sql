WITH judged AS (
  SELECT CASE
    WHEN action_time IS NULL
      OR NOT regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      OR try_strptime(action_time, '%Y-%m-%d %H:%M:%S') IS NULL THEN 'bad_time'
    WHEN date IS NULL OR date <> substr(action_time, 1, 10) THEN 'date_mismatch'
    WHEN session_id IS NULL THEN 'no_session'
    WHEN page_id IS NULL THEN 'no_page'
    WHEN click_category_id IS NULL OR click_product_id IS NULL
      OR ((click_category_id = -1) <> (click_product_id = -1)) THEN 'bad_click'
  END AS reason
  FROM user_visit_action
)
SELECT reason, count(*) AS row_count FROM judged GROUP BY reason
