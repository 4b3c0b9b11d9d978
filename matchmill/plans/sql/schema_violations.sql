WITH listed AS (
    SELECT topic_partition, msg_offset, event_type, list_sort(list(field_path || ':' || broken_rule)) AS found
    FROM violations GROUP BY ALL
)
SELECT DISTINCT topic_partition, msg_offset, listed.event_type,
    coalesce(len(found), 1)::INTEGER AS error_count,
    coalesce(array_to_string(found, '; '), if(fields IS NULL, '$:type', 'event-type:unknown')) AS errors
FROM verdicts LEFT JOIN listed USING (topic_partition, msg_offset)
WHERE stage = 'schema'
