WITH typed AS (
  SELECT city_id,
         CASE WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN 'click'
              WHEN order_category_ids IS NOT NULL THEN 'order'
              WHEN pay_category_ids IS NOT NULL THEN 'pay' END AS t
  FROM user_visit_action
), per_city AS (
  SELECT city_id, count(*) AS actions,
         count(*) FILTER (WHERE t = 'click') AS clicks,
         count(*) FILTER (WHERE t = 'order') AS orders,
         count(*) FILTER (WHERE t = 'pay') AS pays
  FROM typed GROUP BY city_id
)
SELECT p.city_id, c.city_name, c.area, p.actions, p.clicks, p.orders, p.pays
FROM per_city p LEFT JOIN city_info c ON p.city_id = c.city_id
