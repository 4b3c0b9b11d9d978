SELECT window_start, window_start + INTERVAL 15 MINUTE AS window_end, product_id,
    count(*) AS purchase_count, sum(purchase_value) AS revenue, count(DISTINCT user_id) AS distinct_users
FROM (
    SELECT *, epoch_ms((clock // 300000 - unnest([0, 1, 2])) * 300000) AS window_start
    FROM clean_events WHERE event_type = 'in-app-purchase' AND on_time
)
GROUP BY ALL
