-- Inits with their place among the user's inits; the home init has place 1.
SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts NULLS LAST, topic_partition, msg_offset) AS place
FROM clean_events
WHERE event_type = 'init' AND user_id IS NOT NULL
