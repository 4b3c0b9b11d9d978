SELECT if(is_known, event_type, NULL) AS event_type, if(stage IS NULL, 'ok', 'dead_letter') AS status, stage,
    CASE WHEN payload IS NULL THEN 'null_payload'
         WHEN try(decode(payload)) IS NULL THEN 'bad_utf8'
         WHEN document IS NULL THEN 'bad_json'
         WHEN fields IS NULL THEN 'not_object'
         WHEN is_known IS NOT TRUE THEN 'unknown_type'
         WHEN stage = 'schema' THEN 'invalid_fields'
         WHEN stage = 'transform' THEN 'time_range' END AS fault,
    count(*) AS messages
FROM (SELECT *, event_type IN ('init', 'in-app-purchase', 'match') AS is_known FROM verdicts)
GROUP BY 1, 2, 3, 4
