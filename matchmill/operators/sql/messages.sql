-- The rows of all three topics.
SELECT * REPLACE (make_timestamp(epoch_us(broker_ts)) AS broker_ts)
FROM (
    SELECT 'raw' AS topic, * FROM raw_topic
    UNION ALL SELECT 'clean', * FROM clean_topic
    UNION ALL SELECT 'dlq', * FROM dlq_topic
)
