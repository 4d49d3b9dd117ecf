WITH ranged AS (
  SELECT * FROM user_visit_action
  WHERE action_time >= '2025-03-05' AND action_time <= '2025-03-25'
), typed AS (
  SELECT click_category_id, order_category_ids, pay_category_ids,
         CASE WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN 'click'
              WHEN order_category_ids IS NOT NULL THEN 'order'
              WHEN pay_category_ids IS NOT NULL THEN 'pay' END AS action_type
  FROM ranged
), named AS (
  SELECT action_type,
         unnest(CASE action_type
           WHEN 'click' THEN [CAST(click_category_id AS VARCHAR)]
           WHEN 'order' THEN list_filter(string_split(order_category_ids, ','), lambda x: x <> '')
           WHEN 'pay' THEN list_filter(string_split(pay_category_ids, ','), lambda x: x <> '')
         END) AS category_id
  FROM typed
), counts AS (
  SELECT category_id,
         count(*) FILTER (WHERE action_type = 'click') AS click_count,
         count(*) FILTER (WHERE action_type = 'order') AS order_count,
         count(*) FILTER (WHERE action_type = 'pay') AS pay_count
  FROM named GROUP BY category_id
), top AS (
  SELECT category_id FROM counts
  ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id LIMIT 10
), sessions AS (
  SELECT CAST(click_category_id AS VARCHAR) AS category_id, session_id, count(*) AS click_count
  FROM ranged
  WHERE click_category_id IS NOT NULL AND click_category_id <> -1
    AND CAST(click_category_id AS VARCHAR) IN (SELECT category_id FROM top)
  GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY category_id
                               ORDER BY click_count DESC, session_id ASC NULLS FIRST) AS rank
  FROM sessions
)
SELECT category_id, session_id, click_count FROM ranked WHERE rank <= 10
