WITH ordered AS (
  SELECT session_id, page_id,
         row_number() OVER (PARTITION BY session_id
                            ORDER BY action_time ASC NULLS FIRST, page_id ASC NULLS FIRST) AS pos
  FROM user_visit_action
), r1 AS (
  SELECT session_id, min(pos) AS pos FROM ordered WHERE page_id = 1 GROUP BY session_id
), r2 AS (
  SELECT o.session_id, min(o.pos) AS pos FROM ordered o
  JOIN r1 ON o.session_id IS NOT DISTINCT FROM r1.session_id AND o.pos > r1.pos
  WHERE o.page_id = 2 GROUP BY o.session_id
), r3 AS (
  SELECT o.session_id, min(o.pos) AS pos FROM ordered o
  JOIN r2 ON o.session_id IS NOT DISTINCT FROM r2.session_id AND o.pos > r2.pos
  WHERE o.page_id = 3 GROUP BY o.session_id
), r4 AS (
  SELECT o.session_id, min(o.pos) AS pos FROM ordered o
  JOIN r3 ON o.session_id IS NOT DISTINCT FROM r3.session_id AND o.pos > r3.pos
  WHERE o.page_id = 4 GROUP BY o.session_id
), r5 AS (
  SELECT o.session_id, min(o.pos) AS pos FROM ordered o
  JOIN r4 ON o.session_id IS NOT DISTINCT FROM r4.session_id AND o.pos > r4.pos
  WHERE o.page_id = 5 GROUP BY o.session_id
), r6 AS (
  SELECT o.session_id, min(o.pos) AS pos FROM ordered o
  JOIN r5 ON o.session_id IS NOT DISTINCT FROM r5.session_id AND o.pos > r5.pos
  WHERE o.page_id = 6 GROUP BY o.session_id
), r7 AS (
  SELECT o.session_id, min(o.pos) AS pos FROM ordered o
  JOIN r6 ON o.session_id IS NOT DISTINCT FROM r6.session_id AND o.pos > r6.pos
  WHERE o.page_id = 7 GROUP BY o.session_id
), steps AS (
  SELECT 1 AS step, CAST(1 AS BIGINT) AS page_id, count(*) AS sessions FROM r1
  UNION ALL SELECT 2, 2, count(*) FROM r2
  UNION ALL SELECT 3, 3, count(*) FROM r3
  UNION ALL SELECT 4, 4, count(*) FROM r4
  UNION ALL SELECT 5, 5, count(*) FROM r5
  UNION ALL SELECT 6, 6, count(*) FROM r6
  UNION ALL SELECT 7, 7, count(*) FROM r7
)
SELECT step, page_id, sessions, sessions / (SELECT sessions FROM steps WHERE step = 1) AS share
FROM steps
