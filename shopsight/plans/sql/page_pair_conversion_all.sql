WITH ordered AS (
  SELECT *,
         lead(page_id) OVER w AS to_page,
         row_number() OVER w AS pos, count(*) OVER (PARTITION BY session_id) AS n
  FROM user_visit_action
  WINDOW w AS (PARTITION BY session_id ORDER BY action_time ASC NULLS FIRST, page_id ASC NULLS FIRST)
), moves AS (
  SELECT session_id, date, page_id AS from_page, to_page, action_time AS from_time
  FROM ordered WHERE pos < n
), counts AS (
  SELECT from_page, to_page, count(*) AS transition_count
  FROM moves WHERE from_page IS NOT NULL AND to_page IS NOT NULL
  GROUP BY from_page, to_page
), visits AS (
  SELECT page_id, count(*) AS visit_count FROM user_visit_action GROUP BY page_id
)
SELECT c.from_page, c.to_page, c.transition_count, v.visit_count,
       c.transition_count / v.visit_count AS conversion_rate
FROM counts c JOIN visits v ON c.from_page = v.page_id
