WITH split AS (
  SELECT arrival_ts, string_split(value, ' ') AS p,
         chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) AS ws
  FROM ad_click_log
), typed AS (
  SELECT date_trunc('hour', CAST(arrival_ts AS TIMESTAMP)) AS hour, len(p) AS fields,
         CASE WHEN regexp_full_match(trim(p[1], ws), '-?[0-9]+') THEN TRY_CAST(trim(p[1], ws) AS BIGINT) END AS ts_ms,
         CASE WHEN regexp_full_match(trim(p[4], ws), '-?[0-9]+') THEN TRY_CAST(trim(p[4], ws) AS BIGINT) END AS user_id,
         CASE WHEN regexp_full_match(trim(p[5], ws), '-?[0-9]+') THEN TRY_CAST(trim(p[5], ws) AS BIGINT) END AS ad_id
  FROM split
), clicks AS (
  SELECT * FROM typed
  WHERE fields >= 5 AND ts_ms BETWEEN 0 AND 253402300799999 AND user_id IS NOT NULL AND ad_id IS NOT NULL
), span AS (
  SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM clicks
), counted AS (
  SELECT ads.ad_id, span.hour, count(clicks.user_id) AS clicks, count(DISTINCT clicks.user_id) AS users
  FROM span CROSS JOIN (SELECT DISTINCT ad_id FROM clicks) ads
  LEFT JOIN clicks ON clicks.ad_id = ads.ad_id AND clicks.hour = span.hour
  GROUP BY ALL
), compared AS (
  SELECT *, count(*) OVER before AS hours, avg(clicks) OVER before AS expected, stddev_pop(clicks) OVER before AS deviation
  FROM counted
  WINDOW before AS (PARTITION BY ad_id ORDER BY hour ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING)
)
SELECT ad_id, hour, clicks, users, expected FROM compared
WHERE hours = 168 AND clicks >= 20 AND clicks > expected + 3 * deviation
