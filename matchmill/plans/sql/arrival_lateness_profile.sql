WITH tried AS (
    SELECT event_type, purchase_value, epoch_us(broker_ts) - epoch_us(ts) AS delay_us,
        unnest([1, 10, 60, 600, 3600, 21600, 86400]) AS limit_seconds
    FROM clean_events WHERE ts IS NOT NULL
)
SELECT event_type, limit_seconds,
    count(*) AS total_events,
    count(*) FILTER (delay_us < 0) AS early_events,
    count(*) FILTER (is_late) AS late_events,
    late_events / total_events AS late_share,
    coalesce(sum(purchase_value) FILTER (is_late AND event_type = 'in-app-purchase'), 0) AS late_revenue
FROM (SELECT *, delay_us > limit_seconds::BIGINT * 1000000 AS is_late FROM tried)
GROUP BY event_type, limit_seconds
