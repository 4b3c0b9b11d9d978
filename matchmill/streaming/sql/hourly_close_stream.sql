WITH clocked AS (
    SELECT *, max(broker_ts) OVER (PARTITION BY topic_partition ORDER BY msg_offset) AS arrival_clock
    FROM typed WHERE topic = 'clean'
), partitions AS (
    SELECT max(broker_ts) AS reached FROM clocked GROUP BY topic_partition
)
SELECT hour_start, hour_start + INTERVAL 1 HOUR <= (SELECT min(reached) FROM partitions) AS closed,
    count(*) AS messages,
    count(*) FILTER (event_type = 'init') AS inits,
    count(*) FILTER (event_type = 'match') AS matches,
    count(*) FILTER (event_type = 'in-app-purchase') AS purchases,
    sum(purchase_value) FILTER (event_type = 'in-app-purchase') AS revenue,
    count(DISTINCT user_id) FILTER (event_type = 'in-app-purchase') AS buyers
FROM (SELECT *, date_trunc('hour', arrival_clock) AS hour_start FROM clocked)
GROUP BY hour_start
