-- One row per broken rule of each position of the raw topic.
WITH objects AS (
    SELECT * FROM raw_values
    WHERE kind = 'object' AND (event_type, pointer) IN (SELECT (event_type, parent) FROM wire_fields)
), sent AS (
    SELECT member.* FROM raw_values AS member
    JOIN objects USING (topic_partition, msg_offset) WHERE member.parent = objects.pointer
), found AS (
    SELECT topic_partition, msg_offset, broker_ts, msg_key, event_type, parent, name, unnest([
        if(types IS NULL, 'extra', NULL),
        if(NOT list_contains(types, kind), 'type', NULL),
        if(kind IN ('integer', 'number') AND try_cast(value AS DOUBLE) < minimum, 'minimum', NULL),
        if(kind = 'string' AND max_length > 0 AND length(value ->> '$') NOT BETWEEN 1 AND max_length, 'length', NULL)
    ]) AS broken_rule
    FROM sent LEFT JOIN wire_fields USING (event_type, parent, name)
    UNION ALL
    SELECT *, 'required' FROM (
        SELECT topic_partition, msg_offset, broker_ts, msg_key, event_type, field.parent, field.name
        FROM objects JOIN wire_fields AS field USING (event_type) WHERE field.parent = objects.pointer AND required
    ) ANTI JOIN sent USING (topic_partition, msg_offset, parent, name)
)
SELECT * EXCLUDE (parent, name), if(parent = '', name, parent[2:] || '.' || name) AS field_path
FROM found WHERE broken_rule IS NOT NULL
