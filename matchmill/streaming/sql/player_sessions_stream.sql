WITH moments AS (
    SELECT ts, event_type, purchase_value,
        unnest(list_distinct(if(event_type = 'match', [user_a, user_b], [user_id]))) AS user_id
    FROM clean_events WHERE on_time
), spaced AS (
    SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE, true) AS opens
    FROM moments
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end,
    count(*) FILTER (event_type = 'init') AS inits,
    count(*) FILTER (event_type = 'match') AS matches,
    count(*) FILTER (event_type = 'in-app-purchase') AS purchases,
    coalesce(sum(purchase_value) FILTER (event_type = 'in-app-purchase'), 0) AS revenue
FROM (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY user_id ORDER BY ts) AS session_no FROM spaced)
GROUP BY user_id, session_no
