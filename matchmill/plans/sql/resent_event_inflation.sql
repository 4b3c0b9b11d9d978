WITH payloads AS (
    SELECT payload, ts::DATE AS event_date, event_type,
        if(event_type = 'in-app-purchase', coalesce(purchase_value, 0), 0) AS value, count(*) AS copies
    FROM clean_events GROUP BY ALL
)
SELECT event_date, event_type, sum(copies)::BIGINT AS messages, count(*) AS unique_events, max(copies) AS most_copies,
    sum(value * copies) AS reported_revenue, sum(value) AS unique_revenue
FROM payloads
GROUP BY ALL
