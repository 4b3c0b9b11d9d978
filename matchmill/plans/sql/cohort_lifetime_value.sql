WITH members AS (
    SELECT user_id, date_trunc('week', ts)::DATE AS cohort_week FROM timed_inits WHERE place = 1
), spend AS (
    SELECT cohort_week, (date_trunc('week', ts)::DATE - cohort_week) // 7 AS week_number, user_id, purchase_value
    FROM members JOIN sales USING (user_id)
    UNION ALL SELECT cohort_week, 0, NULL, 0 FROM members
), by_week AS (
    SELECT cohort_week, week_number, count(DISTINCT user_id) AS paying_users, sum(purchase_value) AS revenue
    FROM spend WHERE week_number >= 0 GROUP BY ALL
)
SELECT cohort_week, week_number::INTEGER AS week_number, cohort_users, paying_users, revenue,
    sum(revenue) OVER (PARTITION BY cohort_week ORDER BY week_number) AS cumulative_revenue,
    cumulative_revenue / cohort_users AS value_per_user
FROM by_week JOIN (SELECT cohort_week, count(*) AS cohort_users FROM members GROUP BY ALL) USING (cohort_week)
