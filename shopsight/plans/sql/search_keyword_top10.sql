WITH counts AS (
  SELECT search_keyword AS keyword, count(*) AS search_count
  FROM user_visit_action WHERE search_keyword IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY search_count DESC, keyword) AS INTEGER) AS rank,
       keyword, search_count
FROM counts ORDER BY search_count DESC, keyword LIMIT 10
