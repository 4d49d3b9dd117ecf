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
), counts AS (
  WITH typed AS (
    SELECT click_category_id, order_category_ids, pay_category_ids,
           CASE WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN 'click'
                WHEN order_category_ids IS NOT NULL THEN 'order'
                WHEN pay_category_ids IS NOT NULL THEN 'pay' END AS action_type
    FROM user_visit_action
  ), named AS (
    SELECT action_type,
           unnest(CASE action_type
             WHEN 'click' THEN [CAST(click_category_id AS VARCHAR)]
             WHEN 'order' THEN list_filter(string_split(order_category_ids, ','), lambda x: x <> '')
             WHEN 'pay' THEN list_filter(string_split(pay_category_ids, ','), lambda x: x <> '')
           END) AS category_id
    FROM typed
  )
  SELECT category_id,
         count(*) FILTER (WHERE action_type = 'click') AS click_count,
         count(*) FILTER (WHERE action_type = 'order') AS order_count,
         count(*) FILTER (WHERE action_type = 'pay') AS pay_count
  FROM named GROUP BY category_id
), advertised AS (
  SELECT CAST(i.category_id AS VARCHAR) AS category_id, count(*) AS ad_clicks
  FROM clicks c JOIN ad_info i USING (ad_id) WHERE i.category_id IS NOT NULL GROUP BY 1
), joined AS (
  SELECT category_id, coalesce(click_count, 0) AS click_count, coalesce(order_count, 0) AS order_count,
         coalesce(pay_count, 0) AS pay_count, coalesce(ad_clicks, 0) AS ad_clicks
  FROM counts FULL JOIN advertised USING (category_id)
)
SELECT row_number() OVER (ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id) AS rank, *
FROM joined
