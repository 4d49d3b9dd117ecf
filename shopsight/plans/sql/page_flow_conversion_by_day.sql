WITH ordered AS (
  SELECT *,
         lead(page_id) OVER w AS to_page,
         row_number() OVER w AS pos, count(*) OVER (PARTITION BY session_id) AS n
  FROM user_visit_action
  WINDOW w AS (PARTITION BY session_id ORDER BY action_time ASC NULLS FIRST, page_id ASC NULLS FIRST, date ASC NULLS FIRST)
), moves AS (
  SELECT session_id, date, page_id AS from_page, to_page, action_time AS from_time
  FROM ordered WHERE pos < n
), counts AS (
  SELECT date, from_page, to_page, count(*) AS transition_count
  FROM moves WHERE (from_page, to_page) IN ((1, 2), (2, 3), (3, 4), (4, 5), (5, 6), (6, 7))
  GROUP BY date, from_page, to_page
), visits AS (
  SELECT date, page_id, count(*) AS visit_count FROM user_visit_action GROUP BY date, page_id
)
SELECT c.date, c.from_page || '-' || c.to_page AS page_flow,
       c.transition_count / v.visit_count AS conversion_rate
FROM counts c JOIN visits v ON c.date IS NOT DISTINCT FROM v.date AND c.from_page = v.page_id
