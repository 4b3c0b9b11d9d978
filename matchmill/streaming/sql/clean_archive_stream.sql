SELECT if(is_event, ts::DATE, NULL) AS event_date, if(is_event, event_type, 'other') AS event_type,
    count(*) AS messages,
    min(ts) FILTER (is_event) AS first_ts,
    max(ts) FILTER (is_event) AS last_ts,
    max(broker_ts) AS last_arrival
FROM (SELECT *, event_type IN ('init', 'in-app-purchase', 'match') AS is_event FROM typed WHERE topic = 'clean')
GROUP BY 1, 2
