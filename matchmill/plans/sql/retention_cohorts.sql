WITH cohorts AS (
    SELECT user_id, ts::DATE AS cohort_date, platform, count(*) OVER (PARTITION BY ts::DATE, platform) AS cohort_users
    FROM timed_inits WHERE place = 1
)
SELECT cohort_date, cohorts.platform, (ts::DATE - cohort_date)::INTEGER AS day_number, cohort_users,
    count(DISTINCT user_id) AS retained_users, retained_users / cohort_users AS retention
FROM cohorts JOIN timed_inits USING (user_id)
GROUP BY 1, 2, 3, 4
