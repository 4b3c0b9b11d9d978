SELECT ts::DATE AS event_date, country_name, platform, count(DISTINCT user_id) AS distinct_users
FROM clean_events
WHERE event_type = 'init'
GROUP BY ALL
