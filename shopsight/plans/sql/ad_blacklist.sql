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
), rest AS (
  SELECT * FROM clicks WHERE CAST(user_id AS VARCHAR) NOT IN (SELECT user_id FROM blacklist_seed)
), per AS (
  SELECT day, user_id, ad_id, batch_hour, count(*) AS n FROM rest GROUP BY ALL
), running AS (
  SELECT *, sum(n) OVER (PARTITION BY day, user_id, ad_id ORDER BY batch_hour) AS total FROM per
), blocks AS (
  SELECT user_id, min(batch_hour) AS blocked_hour FROM running WHERE total >= 100 GROUP BY user_id
), admitted AS (
  SELECT p.*, b.blocked_hour FROM per p LEFT JOIN blocks b USING (user_id)
  WHERE b.blocked_hour IS NULL OR p.batch_hour <= b.blocked_hour
)
SELECT day, user_id, ad_id, CAST(sum(n) AS BIGINT) AS click_count,
       bool_or(blocked_hour IS NOT NULL) AS blocked
FROM admitted GROUP BY day, user_id, ad_id
