WITH moments AS (
    SELECT * FROM timed_inits QUALIFY event_id = max(event_id) OVER (PARTITION BY user_id, time_ms)
), changes AS (
    SELECT * FROM moments
    QUALIFY lag([country_name, platform]) OVER (PARTITION BY user_id ORDER BY ts)
        IS DISTINCT FROM [country_name, platform]
)
SELECT user_id, row_number() OVER in_order AS version_no, country_name, platform,
    ts AS valid_from, lead(ts) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY user_id ORDER BY ts)
