-- Each row of the raw topic with the stage at which the gate rejects it; null if it is accepted.
SELECT *,
    CASE WHEN document IS NULL THEN 'decode'
         WHEN NOT coalesce(event_type IN ('init', 'in-app-purchase', 'match'), false) THEN 'schema'
         WHEN (topic_partition, msg_offset) IN (SELECT (topic_partition, msg_offset) FROM violations) THEN 'schema'
         WHEN ts IS NULL THEN 'transform' END AS stage
FROM typed WHERE topic = 'raw'
