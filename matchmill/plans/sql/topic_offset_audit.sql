WITH offsets AS (
    SELECT topic, topic_partition, msg_offset, count(*) AS copies, coalesce(max(octet_length(payload)), 0) AS bytes,
        coalesce(msg_offset - lag(msg_offset) OVER (PARTITION BY topic, topic_partition ORDER BY msg_offset) - 1,
                 0) AS gap
    FROM messages GROUP BY topic, topic_partition, msg_offset
)
SELECT topic, topic_partition,
    count(*) AS messages,
    sum(copies - 1)::BIGINT AS redelivered,
    min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset,
    count(*) FILTER (gap > 0) AS gaps,
    sum(gap)::BIGINT AS missing_offsets,
    max(gap) AS largest_gap,
    sum(bytes)::BIGINT AS payload_bytes,
    count(*) / sum(count(*)) OVER (PARTITION BY topic) AS topic_share
FROM offsets
GROUP BY topic, topic_partition
