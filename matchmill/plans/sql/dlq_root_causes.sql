WITH masked AS (
    SELECT msg_key, broker_ts, left(reason, strpos(reason, ': ') - 1) AS stage,
        regexp_replace(regexp_replace(reason[strpos(reason, ': ') + 2:], '<[^>]*>', '<>', 'g'),
                       '[0-9]+', '#', 'g') AS text
    FROM letters WHERE contains(reason, ': ')
), split AS (
    SELECT *, list_distinct([piece FOR piece IN string_split(text, '; ') IF piece <> '']) AS causes FROM masked
)
SELECT stage, cause, count(*) AS letters, count(*) FILTER (len(causes) = 1) AS sole_cause,
    count(DISTINCT msg_key) AS senders, max(broker_ts) AS last_seen
FROM (SELECT *, unnest(causes) AS cause FROM split)
GROUP BY ALL
