WITH single AS (
  SELECT *, count(*) AS copies FROM user_visit_action GROUP BY ALL
), judged AS (
  SELECT *, coalesce(
      regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      AND try_strptime(action_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
      AND date = substr(action_time, 1, 10) AND session_id IS NOT NULL AND page_id IS NOT NULL
      AND (click_category_id = -1) = (click_product_id = -1), false) AS good
  FROM single
)
SELECT date, CAST(sum(copies) AS BIGINT) AS rows_read, CAST(sum(copies - 1) AS BIGINT) AS repeats,
       count(*) FILTER (NOT good) AS rejected, count(*) FILTER (good) AS loaded,
       count(*) FILTER (good AND user_id NOT IN (SELECT user_id FROM user_info)) AS unknown_users,
       count(*) FILTER (good AND click_product_id <> -1
                        AND click_product_id NOT IN (SELECT product_id FROM product_info)) AS unknown_products,
       count(*) FILTER (good AND (city_id IS NULL OR city_id NOT IN (SELECT city_id FROM city_info))) AS unknown_cities
FROM judged GROUP BY date
