SELECT user_id AS uid, country_name, platform, ts AS init_ts FROM clean_inits WHERE place = 1
