WITH counts AS (
  SELECT CAST(click_category_id AS VARCHAR) AS category_id, session_id, count(*) AS click_count
  FROM user_visit_action
  WHERE click_category_id IS NOT NULL AND click_category_id <> -1
  GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY category_id
                               ORDER BY click_count DESC, session_id ASC NULLS FIRST) AS rank
  FROM counts
)
SELECT category_id, CAST(rank AS INTEGER) AS rank, session_id, click_count
FROM ranked WHERE rank <= 10
