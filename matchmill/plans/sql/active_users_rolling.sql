WITH active AS (
    SELECT DISTINCT user_id, epoch_ms(time_ms)::DATE AS seen_on
    FROM (
        SELECT user_id, time_ms FROM init_log
        UNION ALL SELECT user_id, time_ms FROM purchase_log
        UNION ALL SELECT unnest([user_a, user_b]), time_ms FROM match_log
    )
    WHERE user_id IS NOT NULL AND time_ms BETWEEN 0 AND 253402300799999
)
SELECT event_date,
    count(DISTINCT user_id) FILTER (seen_on = event_date) AS daily_users,
    count(DISTINCT user_id) FILTER (seen_on > event_date - 7) AS weekly_users,
    count(DISTINCT user_id) FILTER (seen_on > event_date - 28) AS monthly_users,
    count(DISTINCT user_id) - count(DISTINCT user_id) FILTER (seen_on < event_date) AS new_users,
    daily_users / monthly_users AS stickiness
FROM (SELECT DISTINCT seen_on AS event_date FROM active) JOIN active ON seen_on <= event_date
GROUP BY event_date
