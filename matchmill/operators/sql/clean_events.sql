SELECT *, coalesce(ts BETWEEN broker_ts - INTERVAL 10 MINUTE AND broker_ts + INTERVAL 1 MINUTE, false) AS on_time
FROM typed
WHERE topic = 'clean' AND event_type IN ('init', 'in-app-purchase', 'match')
