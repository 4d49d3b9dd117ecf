WITH ordered AS (
  SELECT session_id, page_id,
         row_number() OVER (PARTITION BY session_id
                            ORDER BY action_time ASC NULLS FIRST, page_id ASC NULLS FIRST) AS pos
  FROM user_visit_action
), walks AS (
  SELECT s.session_id, s.pos
  FROM ordered s
  JOIN ordered n ON s.session_id IS NOT DISTINCT FROM n.session_id
                AND n.pos BETWEEN s.pos AND s.pos + 6
  WHERE s.page_id = 1
  GROUP BY s.session_id, s.pos
  HAVING count(*) FILTER (WHERE n.page_id = [1, 2, 3, 4, 5, 6, 7][n.pos - s.pos + 1]) = 7
)
SELECT session_id, count(*) AS completions FROM walks GROUP BY session_id
