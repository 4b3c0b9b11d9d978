-- One row per purchase and two per match, with the user's home init and their country as known on arrival.
WITH roles AS (
    SELECT topic_partition, msg_offset, broker_ts, ts, 'buyer' AS user_role, user_id, purchase_value
    FROM clean_events WHERE event_type = 'in-app-purchase'
    UNION ALL
    SELECT topic_partition, msg_offset, broker_ts, ts, unnest(['a', 'b']), unnest([user_a, user_b]), NULL
    FROM clean_events WHERE event_type = 'match'
)
SELECT roles.*,
    home.user_id IS NOT NULL AS has_init,
    home.ts AS home_ts,
    home.platform AS home_platform,
    coalesce(home.country_name, 'UNKNOWN') AS home_country,
    coalesce((SELECT arg_min_null(init.country_name, init.place) FROM clean_inits AS init
              WHERE init.user_id = roles.user_id AND init.broker_ts <= roles.broker_ts), 'UNKNOWN') AS arrival_country
FROM roles LEFT JOIN clean_inits AS home ON home.user_id = roles.user_id AND home.place = 1
