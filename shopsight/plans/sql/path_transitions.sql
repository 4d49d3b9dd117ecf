WITH ordered AS (
  SELECT *,
         lead(page_id) OVER w AS to_page,
         row_number() OVER w AS pos, count(*) OVER (PARTITION BY session_id) AS n
  FROM user_visit_action
  WINDOW w AS (PARTITION BY session_id ORDER BY action_time ASC NULLS FIRST, page_id ASC NULLS FIRST)
), moves AS (
  SELECT session_id, date, page_id AS from_page, to_page, action_time AS from_time
  FROM ordered WHERE pos < n
)
SELECT session_id, from_page, to_page, from_time FROM moves
WHERE (from_page, to_page) IN ((1, 2), (2, 3), (3, 4), (4, 5), (5, 6), (6, 7))
