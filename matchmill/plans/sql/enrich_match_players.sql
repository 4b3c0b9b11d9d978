SELECT topic_partition, msg_offset, user_role, user_id, ts, home_country AS country_name, home_platform AS platform
FROM clean_appearances
WHERE user_role <> 'buyer'
