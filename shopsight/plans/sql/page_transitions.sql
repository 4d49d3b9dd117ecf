WITH ordered AS (
  SELECT session_id, page_id, action_time,
         lead(page_id) OVER w AS to_page, lead(action_time) OVER w AS to_time,
         row_number() OVER w AS pos, count(*) OVER (PARTITION BY session_id) AS n
  FROM user_visit_action
  WINDOW w AS (PARTITION BY session_id ORDER BY action_time ASC NULLS FIRST, page_id ASC NULLS FIRST)
)
SELECT session_id, page_id AS from_page, to_page, action_time AS from_time, to_time
FROM ordered WHERE pos < n
