WITH bought AS (
  SELECT user_id, action_time, unnest(string_split(order_product_ids, ',')) AS product_id
  FROM user_visit_action
  WHERE (click_category_id IS NULL OR click_category_id = -1) AND order_category_ids IS NOT NULL
), paid AS (
  SELECT user_id, action_time, unnest(string_split(pay_product_ids, ',')) AS product_id FROM user_visit_action
)
SELECT user_id, product_id, count(*) AS unpaid_lines, min(action_time) AS first_order_time,
       max(action_time) AS last_order_time
FROM bought b
WHERE product_id <> '' AND NOT EXISTS (
  SELECT 1 FROM paid p
  WHERE p.user_id = b.user_id AND p.product_id = b.product_id AND p.action_time >= b.action_time)
GROUP BY user_id, product_id
