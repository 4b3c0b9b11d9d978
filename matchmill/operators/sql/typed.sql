-- The top-level fields of each message; null if absent or of the wrong type.
SELECT topic, topic_partition, msg_offset, broker_ts, msg_key, payload, document, fields,
    if(json_type(fields['event-type']) = 'VARCHAR', fields['event-type'] ->> '$', NULL) AS event_type,
    if(regexp_full_match(fields['time'], '\d+'), try_cast(fields['time']::VARCHAR AS BIGINT), NULL) AS clock,
    epoch_ms(if(clock <= 253402300799999, clock, NULL)) AS ts,
    if(regexp_matches(fields['user-id'], '^"|^-?\d+$'), fields['user-id'] ->> '$', NULL) AS user_id,
    try_cast(if(regexp_matches(fields['purchase_value'], '^[-\d]'), fields['purchase_value']::VARCHAR, NULL) AS DOUBLE)
        AS purchase_value,
    if(json_type(fields['product-id']) = 'VARCHAR', fields['product-id'] ->> '$', NULL) AS product_id,
    if(json_type(fields['country']) = 'VARCHAR', fields['country'] ->> '$', NULL) AS country,
    if(json_type(fields['country_name']) = 'VARCHAR', fields['country_name'] ->> '$', NULL) AS country_name,
    if(json_type(fields['platform']) = 'VARCHAR', fields['platform'] ->> '$', NULL) AS platform,
    if(json_type(fields['user-a']) = 'VARCHAR', fields['user-a'] ->> '$', NULL) AS user_a,
    if(json_type(fields['user-b']) = 'VARCHAR', fields['user-b'] ->> '$', NULL) AS user_b
FROM decoded
