-- Every value in the objects of the raw topic, each position once. The object itself has the empty pointer.
WITH RECURSIVE walk AS (
    SELECT DISTINCT topic_partition, msg_offset, broker_ts, msg_key, event_type,
        NULL::VARCHAR AS parent, NULL::VARCHAR AS name, '' AS pointer, json(document)::VARCHAR AS value
    FROM typed WHERE topic = 'raw' AND fields IS NOT NULL
    UNION ALL
    SELECT topic_partition, msg_offset, broker_ts, msg_key, event_type, pointer, child,
        pointer || '/' || replace(replace(child, '~', '~0'), '/', '~1'),
        list_reverse(json_extract(value, '$.*'))[list_position(list_reverse(json_keys(value)), child)]::VARCHAR
    FROM (SELECT *, unnest(list_distinct(json_keys(value))) AS child FROM walk WHERE value[1] = '{')
)
SELECT *,
    CASE WHEN value[1] = '"' THEN 'string'
         WHEN value[1] = '{' THEN 'object'
         WHEN value[1] = '[' THEN 'array'
         WHEN value = 'null' THEN 'null'
         WHEN value IN ('true', 'false') THEN 'boolean'
         WHEN regexp_full_match(value, '-?\d+') THEN 'integer'
         ELSE 'number' END AS kind
FROM walk
