WITH clicks AS (
  SELECT c.area, u.click_product_id AS product_id
  FROM user_visit_action u LEFT JOIN city_info c ON u.city_id = c.city_id
  WHERE u.click_category_id IS NOT NULL AND u.click_category_id <> -1
    AND u.click_product_id IS NOT NULL AND u.click_product_id <> -1
), counts AS (
  SELECT area, product_id, count(*) AS click_count FROM clicks GROUP BY area, product_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY area ORDER BY click_count DESC, product_id) AS rank
  FROM counts
)
SELECT r.area, CAST(r.rank AS INTEGER) AS rank, r.product_id, p.product_name, r.click_count
FROM ranked r LEFT JOIN product_info p ON r.product_id = p.product_id
WHERE r.rank <= 3
