SELECT date_trunc('minute', ts) AS window_start, window_start + INTERVAL 1 MINUTE AS window_end,
    count(*) AS purchase_count, sum(purchase_value) AS revenue, count(DISTINCT user_id) AS distinct_users
FROM clean_appearances
WHERE user_role = 'buyer' AND ts IS NOT NULL
GROUP BY 1
