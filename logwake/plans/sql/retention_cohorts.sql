WITH active AS MATERIALIZED (
    SELECT DISTINCT user_id, day, min(day) OVER (PARTITION BY user_id) AS cohort_day FROM @timed_requests
), cohorts AS (
    SELECT cohort_day, count(DISTINCT user_id) AS size FROM active GROUP BY cohort_day
)
SELECT cohort_day, (day - cohort_day)::INTEGER AS days_since, count(*) AS users, count(*) / size AS retained
FROM active JOIN cohorts USING (cohort_day)
GROUP BY cohort_day, day, size
