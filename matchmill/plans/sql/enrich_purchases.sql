SELECT topic_partition, msg_offset, ts, user_id, purchase_value, home_country AS country_name
FROM clean_appearances
WHERE user_role = 'buyer'
