WITH accepted AS (
    SELECT DISTINCT topic_partition, msg_offset, broker_ts, ts, event_type,
        user_id, user_a, user_b, purchase_value, country
    FROM verdicts WHERE stage IS NULL
), facts AS (
    SELECT *, unnest(if(event_type = 'match', [user_a, user_b], [user_id])) AS who
    FROM accepted WHERE event_type <> 'init'
), placed AS (
    SELECT *, (SELECT arg_min(init.country, (init.ts, init.topic_partition, init.msg_offset)) FROM accepted AS init
               WHERE init.event_type = 'init' AND init.user_id = facts.who
                 AND init.broker_ts <= facts.broker_ts) AS home
    FROM facts
)
SELECT date_trunc('minute', ts) AS window_start, coalesce(country_name, 'UNKNOWN') AS country_name,
    count(*) FILTER (event_type <> 'match') AS purchase_count,
    coalesce(sum(purchase_value), 0) AS revenue,
    count(*) FILTER (event_type = 'match') AS matches
FROM placed LEFT JOIN country_lookup ON home = country_id
GROUP BY 1, 2
