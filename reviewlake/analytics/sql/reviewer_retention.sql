WITH visits AS (
  SELECT user_id, CAST(date_trunc('month', added) AS DATE) AS month, min(month) OVER (PARTITION BY user_id) AS cohort_month
  FROM ${timed_reviews}
  WHERE added IS NOT NULL AND NOT ${blank(user_id)}
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since,
       count(DISTINCT user_id) AS active_reviewers, cohort_size, active_reviewers / cohort_size AS retention
FROM visits
JOIN (SELECT cohort_month, count(DISTINCT user_id) AS cohort_size FROM visits GROUP BY cohort_month) USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
