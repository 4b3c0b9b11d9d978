WITH first_pass AS (
    SELECT DISTINCT topic_partition, msg_offset, stage, fields IS NOT NULL AS is_object,
        if(stage IS NULL AND event_type = 'in-app-purchase', string_split(product_id, '.'), NULL) AS parts
    FROM verdicts
), ends AS (
    SELECT topic_partition, max(msg_offset) AS last_offset FROM first_pass GROUP BY topic_partition
), both_passes AS (
    SELECT topic_partition, msg_offset, NULL::BIGINT AS source_offset, parts,
        coalesce(stage, if(len(parts) != 2, 'transform', 'clean')) AS outcome
    FROM first_pass
    UNION ALL
    SELECT topic_partition, last_offset + row_number() OVER (PARTITION BY topic_partition ORDER BY msg_offset),
        msg_offset, parts, coalesce(stage, if(len(parts) < 2, 'transform', 'clean'))
    FROM first_pass JOIN ends USING (topic_partition)
    WHERE is_object AND (stage IS NOT NULL OR len(parts) != 2)
)
SELECT topic_partition, msg_offset, source_offset, outcome,
    if(outcome = 'clean', upper(replace(parts[1], 'ß', 'ss')), NULL) AS product_family
FROM both_passes
