WITH typed AS (
  SELECT coalesce('s' || session_id, '') AS session, action_time,
         nullif(trim(regexp_replace(lower(search_keyword), ' +', ' ', 'g'), ' '), '') AS keyword,
         nullif(click_category_id, -1) AS category_id
  FROM user_visit_action
), times AS (
  SELECT session, action_time, lead(action_time) OVER (PARTITION BY session ORDER BY action_time) AS until
  FROM (SELECT DISTINCT session, action_time FROM typed WHERE keyword IS NOT NULL)
), reached AS (
  SELECT DISTINCT t.session, t.action_time, a.category_id
  FROM times t JOIN typed a
    ON a.session = t.session AND a.action_time >= t.action_time AND (t.until IS NULL OR a.action_time < t.until)
  WHERE a.category_id IS NOT NULL
), searches AS (
  SELECT session, action_time, keyword FROM typed WHERE keyword IS NOT NULL
), of_keyword AS (
  SELECT keyword, count(*) AS searches FROM searches GROUP BY 1
), after_any AS (
  SELECT category_id, count(*) / (SELECT count(*) FROM searches) AS share
  FROM searches JOIN reached USING (session, action_time) GROUP BY 1
), pairs AS (
  SELECT keyword, category_id, count(*) AS reached_searches
  FROM searches JOIN reached USING (session, action_time) GROUP BY 1, 2
)
SELECT keyword, category_id, searches, reached_searches, reached_searches / searches AS share,
       reached_searches / searches / after_any.share AS lift
FROM pairs JOIN of_keyword USING (keyword) JOIN after_any USING (category_id)
