WITH split AS (
  SELECT log_offset, arrival_ts, value, string_split(value, ' ') AS p,
         chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) AS ws
  FROM ad_click_log
), typed AS (
  SELECT *,
         CASE WHEN regexp_full_match(trim(p[1], ws), '-?[0-9]+') THEN TRY_CAST(trim(p[1], ws) AS BIGINT) END AS ts_ms,
         CASE WHEN regexp_full_match(trim(p[4], ws), '-?[0-9]+') THEN TRY_CAST(trim(p[4], ws) AS BIGINT) END AS user_id,
         CASE WHEN regexp_full_match(trim(p[5], ws), '-?[0-9]+') THEN TRY_CAST(trim(p[5], ws) AS BIGINT) END AS ad_id
  FROM split
), clicks AS (
  SELECT log_offset, arrival_ts, epoch_ms(ts_ms) AS ts, CAST(epoch_ms(ts_ms) AS DATE) AS day,
         p[2] AS area, p[3] AS city, user_id, ad_id, ts_ms,
         date_trunc('hour', CAST(arrival_ts AS TIMESTAMP)) AS batch_hour
  FROM typed
  WHERE len(p) >= 5 AND ts_ms BETWEEN 0 AND 253402300799999
    AND user_id IS NOT NULL AND ad_id IS NOT NULL
)
, active AS (
  SELECT DISTINCT a.date, trim(c.area, ' ') AS area, a.user_id
  FROM user_visit_action a JOIN city_info c USING (city_id) WHERE a.date IS NOT NULL
)
SELECT a.date, a.area, count(DISTINCT a.user_id) AS active_users, count(c.log_offset) AS clicks,
       count(c.log_offset) / count(DISTINCT a.user_id) AS click_rate
FROM active a LEFT JOIN clicks c
  ON c.user_id = a.user_id AND c.area = a.area AND strftime(c.day, '%Y-%m-%d') = a.date
GROUP BY a.date, a.area
