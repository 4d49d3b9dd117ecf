WITH ranged AS (
  SELECT * FROM user_visit_action
  WHERE action_time >= '2025-03-05' AND action_time <= '2025-03-25'
), ordered AS (
  SELECT session_id, page_id, lead(page_id) OVER w AS to_page,
         row_number() OVER w AS pos, count(*) OVER (PARTITION BY session_id) AS n
  FROM ranged
  WINDOW w AS (PARTITION BY session_id ORDER BY action_time ASC NULLS FIRST, page_id ASC NULLS FIRST)
), counts AS (
  SELECT page_id AS from_page, to_page, count(*) AS transition_count
  FROM ordered
  WHERE pos < n AND (page_id, to_page) IN ((1, 2), (2, 3), (3, 4), (4, 5), (5, 6), (6, 7))
  GROUP BY 1, 2
), visits AS (
  SELECT page_id, count(*) AS visit_count FROM ranged GROUP BY page_id
)
SELECT c.from_page || '-' || c.to_page AS page_flow,
       c.transition_count / v.visit_count AS conversion_rate
FROM counts c JOIN visits v ON c.from_page = v.page_id
