SELECT topic_partition, msg_offset, broker_ts, msg_key,
    if(json_type(fields['reason']) = 'VARCHAR', fields['reason'] ->> '$', NULL) AS reason,
    if(regexp_full_match(fields['failed_at'], '-?\d+'),
       try_cast(fields['failed_at']::VARCHAR AS BIGINT), NULL) AS failed_at,
    if(json_type(fields['original']) = 'OBJECT', fields['original'], NULL) AS original_object
FROM decoded WHERE topic = 'dlq'
