WITH typed AS (
  SELECT coalesce('s' || session_id, '') AS session, action_time, search_keyword,
         coalesce(click_category_id, -1) <> -1 AS is_click,
         coalesce(click_category_id, -1) = -1 AND order_category_ids IS NOT NULL AS is_order
  FROM user_visit_action
), times AS (
  SELECT session, action_time, lead(action_time) OVER (PARTITION BY session ORDER BY action_time) AS until
  FROM (SELECT DISTINCT session, action_time FROM typed WHERE search_keyword IS NOT NULL)
), outcomes AS (
  SELECT t.session, t.action_time, coalesce(bool_or(a.is_click), false) AS clicked,
         coalesce(bool_or(a.is_order), false) AS ordered
  FROM times t JOIN typed a
    ON a.session = t.session AND a.action_time >= t.action_time AND (t.until IS NULL OR a.action_time < t.until)
  GROUP BY ALL
)
SELECT search_keyword AS keyword, count(*) AS searches, count(*) FILTER (WHERE clicked) AS clicked_searches,
       count(*) FILTER (WHERE ordered) AS ordered_searches
FROM typed JOIN outcomes USING (session, action_time) WHERE search_keyword IS NOT NULL GROUP BY 1
