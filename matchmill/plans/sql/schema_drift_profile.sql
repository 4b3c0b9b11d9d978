SELECT event_type, pointer AS field_pointer, kind AS json_type, types IS NOT NULL AS is_declared,
    count(*) AS messages, min(broker_ts) AS first_seen, max(broker_ts) AS last_seen
FROM raw_values LEFT JOIN wire_fields USING (event_type, parent, name)
WHERE pointer <> ''
GROUP BY ALL
