WITH accepted AS (
    SELECT DISTINCT topic_partition, msg_offset, broker_ts, user_id, country
    FROM verdicts WHERE stage IS NULL AND event_type = 'init'
)
SELECT country, count(*) AS inits, count(DISTINCT user_id) AS distinct_users,
    min(broker_ts) AS first_seen, max(broker_ts) AS last_seen,
    count(*) / (SELECT count(*) FROM accepted) AS init_share
FROM accepted
WHERE country NOT IN (SELECT country_id FROM country_lookup)
GROUP BY country
