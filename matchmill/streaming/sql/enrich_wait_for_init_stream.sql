WITH first_to_arrive AS (
    SELECT * FROM clean_inits
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY broker_ts, topic_partition, msg_offset) = 1
)
SELECT purchase.topic_partition, purchase.msg_offset, user_id,
    CASE WHEN init.broker_ts <= purchase.broker_ts THEN 'known'
         WHEN init.broker_ts <= purchase.broker_ts + INTERVAL 10 MINUTE THEN 'waited'
         ELSE 'timed_out' END AS resolution,
    if(resolution = 'timed_out', 'UNKNOWN', coalesce(init.country_name, 'UNKNOWN')) AS country_name,
    CASE resolution WHEN 'known' THEN 0
                    WHEN 'waited' THEN (epoch_us(init.broker_ts) - epoch_us(purchase.broker_ts)) // 1000 END AS wait_ms
FROM clean_events AS purchase LEFT JOIN first_to_arrive AS init USING (user_id)
WHERE purchase.event_type = 'in-app-purchase'
