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
, shown AS (
  SELECT c.user_id, c.ad_id, c.ts_ms, c.log_offset, CAST(i.product_id AS VARCHAR) AS product_id
  FROM clicks c JOIN ad_info i USING (ad_id)
), bought AS (
  SELECT row_number() OVER () AS line, *
  FROM (SELECT user_id, epoch_ms(TRY_CAST(action_time AS TIMESTAMP)) AS ordered_at,
               unnest(string_split(order_product_ids, ',')) AS product_id
        FROM user_visit_action
        WHERE (click_category_id IS NULL OR click_category_id = -1) AND order_category_ids IS NOT NULL
          AND regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'))
  WHERE product_id <> '' AND ordered_at IS NOT NULL
), credited AS (
  SELECT b.line, b.user_id, s.ad_id
  FROM bought b JOIN shown s
    ON s.user_id = b.user_id AND s.product_id = b.product_id AND b.ordered_at - s.ts_ms BETWEEN 0 AND 7 * 86400000
  QUALIFY row_number() OVER (PARTITION BY b.line ORDER BY s.ts_ms DESC, s.log_offset DESC) = 1
)
SELECT i.ad_id, i.product_id,
       (SELECT count(*) FROM clicks c WHERE c.ad_id = i.ad_id) AS clicks,
       (SELECT count(*) FROM credited c WHERE c.ad_id = i.ad_id) AS credited_orders,
       (SELECT count(DISTINCT user_id) FROM credited c WHERE c.ad_id = i.ad_id) AS buyers
FROM ad_info i
