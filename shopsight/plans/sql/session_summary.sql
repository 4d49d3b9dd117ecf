WITH typed AS (
  SELECT *,
         CASE WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN 'click'
              WHEN order_category_ids IS NOT NULL THEN 'order'
              WHEN pay_category_ids IS NOT NULL THEN 'pay' END AS t
  FROM user_visit_action
)
SELECT session_id, min(user_id) AS user_id, min(action_time) AS first_time,
       max(action_time) AS last_time, count(*) AS actions,
       count(*) FILTER (WHERE t = 'click') AS clicks,
       count(*) FILTER (WHERE t = 'order') AS orders,
       count(*) FILTER (WHERE t = 'pay') AS pays,
       count(*) FILTER (WHERE t IS NULL AND search_keyword IS NOT NULL) AS searches,
       count(DISTINCT page_id) AS pages
FROM typed GROUP BY session_id
