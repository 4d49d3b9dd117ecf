WITH typed AS (
  SELECT click_category_id, order_category_ids, pay_category_ids,
         CASE WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN 'click'
              WHEN order_category_ids IS NOT NULL THEN 'order'
              WHEN pay_category_ids IS NOT NULL THEN 'pay' END AS action_type
  FROM user_visit_action
), named AS (
  SELECT action_type,
         unnest(CASE action_type
           WHEN 'click' THEN [CAST(click_category_id AS VARCHAR)]
           WHEN 'order' THEN list_filter(string_split(order_category_ids, ','), lambda x: x <> '')
           WHEN 'pay' THEN list_filter(string_split(pay_category_ids, ','), lambda x: x <> '')
         END) AS category_id
  FROM typed
)
SELECT category_id, action_type, count(*) AS action_count
FROM named GROUP BY category_id, action_type
