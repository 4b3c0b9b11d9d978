SELECT msg_key,
    count(*) AS messages,
    count(*) FILTER (stage = 'decode') AS decode_failures,
    count(*) FILTER (stage = 'schema') AS schema_failures,
    count(*) FILTER (stage = 'transform') AS transform_failures,
    count(stage) / count(*) AS reject_rate,
    max(broker_ts) FILTER (stage IS NOT NULL) AS last_rejected_at,
    rank() OVER (ORDER BY count(stage) DESC) AS sender_rank
FROM (SELECT DISTINCT topic_partition, msg_offset, broker_ts, msg_key, stage FROM verdicts)
GROUP BY msg_key
HAVING count(stage) > 0
