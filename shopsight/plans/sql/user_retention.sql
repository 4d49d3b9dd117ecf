WITH days AS (
  SELECT DISTINCT user_id, TRY_CAST(date AS DATE) AS day FROM user_visit_action
  WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(date AS DATE) IS NOT NULL
), cohorts AS (
  SELECT user_id, min(day) AS cohort_day FROM days GROUP BY user_id
), sizes AS (
  SELECT cohort_day, count(*) AS cohort_users FROM cohorts GROUP BY cohort_day
)
SELECT cohort_day, day - cohort_day AS days_later, count(*) AS active_users, cohort_users,
       count(*) / cohort_users AS retention
FROM days JOIN cohorts USING (user_id) JOIN sizes USING (cohort_day)
GROUP BY cohort_day, day, cohort_users
