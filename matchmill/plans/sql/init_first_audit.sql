SELECT topic_partition, msg_offset, user_role, user_id, ts, home_ts AS first_init_ts,
    if(home_ts IS NULL, 'no_init', 'before_init') AS problem
FROM clean_appearances
WHERE ts IS NOT NULL AND user_id IS NOT NULL AND NOT coalesce(home_ts <= ts, false)
