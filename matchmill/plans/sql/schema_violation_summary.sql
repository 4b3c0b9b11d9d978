SELECT event_type, field_path, broken_rule,
    count(*) AS messages,
    count(*) FILTER (siblings = 1) AS sole_cause,
    count(DISTINCT msg_key) AS senders,
    min(broker_ts) AS first_seen,
    max(broker_ts) AS last_seen
FROM (SELECT *, count(*) OVER (PARTITION BY topic_partition, msg_offset) AS siblings FROM violations)
GROUP BY ALL
