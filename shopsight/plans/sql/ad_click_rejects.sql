WITH split AS (
  SELECT log_offset, value, string_split(value, ' ') AS p,
         chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) AS ws
  FROM ad_click_log
), typed AS (
  SELECT *,
         CASE WHEN regexp_full_match(trim(p[1], ws), '-?[0-9]+') THEN TRY_CAST(trim(p[1], ws) AS BIGINT) END AS ts_ms,
         CASE WHEN regexp_full_match(trim(p[4], ws), '-?[0-9]+') THEN TRY_CAST(trim(p[4], ws) AS BIGINT) END AS user_id,
         CASE WHEN regexp_full_match(trim(p[5], ws), '-?[0-9]+') THEN TRY_CAST(trim(p[5], ws) AS BIGINT) END AS ad_id
  FROM split
), judged AS (
  SELECT log_offset, value,
         CASE WHEN len(p) < 5 THEN 'too_few_fields'
              WHEN ts_ms IS NULL OR ts_ms < 0 OR ts_ms > 253402300799999 THEN 'bad_ts'
              WHEN user_id IS NULL THEN 'bad_user'
              WHEN ad_id IS NULL THEN 'bad_ad' END AS reason
  FROM typed
)
SELECT * FROM judged WHERE reason IS NOT NULL
