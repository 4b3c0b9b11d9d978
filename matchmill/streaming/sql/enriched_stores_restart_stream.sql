SELECT topic_partition, msg_offset, user_role, user_id, ts, purchase_value, arrival_country AS country_name
FROM clean_appearances
