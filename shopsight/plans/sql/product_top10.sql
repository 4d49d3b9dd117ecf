WITH typed AS (
  SELECT *,
         CASE WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN 'click'
              WHEN order_category_ids IS NOT NULL THEN 'order'
              WHEN pay_category_ids IS NOT NULL THEN 'pay' END AS action_type
  FROM user_visit_action
), named AS (
  SELECT action_type,
         unnest(CASE action_type
           WHEN 'click' THEN CASE WHEN click_product_id IS NOT NULL AND click_product_id <> -1
                                  THEN [CAST(click_product_id AS VARCHAR)] ELSE [] END
           WHEN 'order' THEN list_filter(string_split(order_product_ids, ','), lambda x: x <> '')
           WHEN 'pay' THEN list_filter(string_split(pay_product_ids, ','), lambda x: x <> '')
         END) AS product_id
  FROM typed
), counts AS (
  SELECT product_id,
         count(*) FILTER (WHERE action_type = 'click') AS click_count,
         count(*) FILTER (WHERE action_type = 'order') AS order_count,
         count(*) FILTER (WHERE action_type = 'pay') AS pay_count
  FROM named GROUP BY product_id
)
SELECT * FROM counts
ORDER BY click_count DESC, order_count DESC, pay_count DESC, product_id LIMIT 10
