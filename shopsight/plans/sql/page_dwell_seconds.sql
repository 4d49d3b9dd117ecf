WITH ordered AS (
  SELECT session_id, page_id, action_time,
         lead(action_time) OVER w AS to_time,
         row_number() OVER w AS pos, count(*) OVER (PARTITION BY session_id) AS n
  FROM user_visit_action
  WINDOW w AS (PARTITION BY session_id ORDER BY action_time ASC NULLS FIRST, page_id ASC NULLS FIRST)
), timed AS (
  SELECT page_id,
         epoch(try_strptime(to_time, '%Y-%m-%d %H:%M:%S'))
           - epoch(try_strptime(action_time, '%Y-%m-%d %H:%M:%S')) AS gap
  FROM ordered
  WHERE pos < n AND page_id IS NOT NULL
    AND regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND regexp_full_match(to_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(action_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
    AND try_strptime(to_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
)
SELECT page_id, count(*) AS moves, avg(gap) AS avg_seconds, CAST(max(gap) AS BIGINT) AS max_seconds
FROM timed GROUP BY page_id
