WITH originals AS (
    SELECT *, list_reverse(json_keys(original_object)) AS names,
        list_reverse(json_extract(original_object, '$.*')) AS contents,
        contents[list_position(names, 'event-type')] ->> '$' AS event_type,
        contents[list_position(names, 'time')]::VARCHAR AS clock,
        contents[list_position(names, if(event_type = 'match', 'user-a', 'user-id'))] AS who
    FROM letters
), keyed AS (
    SELECT *, coalesce(
        event_type IN ('init', 'in-app-purchase', 'match')
        AND regexp_full_match(clock, '\d+') AND try_cast(clock AS BIGINT) <= 253402300799999
        AND (json_type(who) = 'VARCHAR' OR (event_type <> 'match' AND regexp_full_match(who, '-?\d+'))),
        false) AS has_key
    FROM originals
)
SELECT letter.topic_partition, letter.msg_offset,
    CASE WHEN NOT has_key THEN 'no_key' WHEN count(event.broker_ts) = 0 THEN 'open' ELSE 'recovered' END AS recovery,
    min(event.broker_ts) AS recovered_at,
    (epoch_us(min(event.broker_ts)) - epoch_us(letter.broker_ts)) // 1000 AS wait_ms
FROM keyed AS letter
LEFT JOIN clean_events AS event
    ON if(has_key, letter.event_type, NULL) = event.event_type
    AND letter.clock = event.clock::VARCHAR
    AND (who ->> '$') = if(event.event_type = 'match', user_a, user_id)
    AND event.broker_ts >= letter.broker_ts
GROUP BY letter.topic_partition, letter.msg_offset, letter.broker_ts, has_key
