WITH ordered AS (
  SELECT session_id, page_id,
         row_number() OVER (PARTITION BY session_id
                            ORDER BY action_time ASC NULLS FIRST, page_id ASC NULLS FIRST) AS pos,
         count(*) OVER (PARTITION BY session_id) AS n
  FROM user_visit_action
), marks AS (
  SELECT page_id, 1 AS e, 0 AS x FROM ordered WHERE pos = 1
  UNION ALL
  SELECT page_id, 0 AS e, 1 AS x FROM ordered WHERE pos = n
)
SELECT page_id, CAST(sum(e) AS BIGINT) AS entries, CAST(sum(x) AS BIGINT) AS exits
FROM marks GROUP BY page_id
