-- Logged inits with a user and a usable time, once each; the user's first has place 1.
-- DuckDB's upper() maps letters one to one, so the sharp s is spelled out.
SELECT event_id, user_id, time_ms, epoch_ms(time_ms) AS ts,
    coalesce(country_name, 'UNKNOWN') AS country_name,
    upper(replace(platform, 'ß', 'SS')) AS platform,
    row_number() OVER (PARTITION BY user_id ORDER BY time_ms, event_id) AS place
FROM (SELECT DISTINCT * FROM init_log WHERE user_id IS NOT NULL AND time_ms BETWEEN 0 AND 253402300799999)
LEFT JOIN country_lookup ON country = country_id
