WITH orders AS (
  SELECT row_number() OVER () AS order_no,
         list_distinct(list_filter(string_split(order_product_ids, ','), lambda x: x <> '')) AS products
  FROM user_visit_action
  WHERE (click_category_id IS NULL OR click_category_id = -1) AND order_category_ids IS NOT NULL
), items AS (
  SELECT order_no, unnest(products) AS product_id FROM orders
), held AS (
  SELECT product_id, count(*) AS n FROM items GROUP BY product_id
), pairs AS (
  SELECT a.product_id, b.product_id AS other_product_id, count(*) AS orders_together
  FROM items a JOIN items b ON a.order_no = b.order_no AND a.product_id <> b.product_id GROUP BY ALL
)
SELECT p.product_id, other_product_id, orders_together, orders_together / h.n AS confidence,
       orders_together / h.n / (o.n / (SELECT count(DISTINCT order_no) FROM items)) AS lift
FROM pairs p JOIN held h ON h.product_id = p.product_id JOIN held o ON o.product_id = other_product_id
