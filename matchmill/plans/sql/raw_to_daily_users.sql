SELECT ts::DATE AS event_date,
    coalesce(country_lookup.country_name, 'UNKNOWN') AS country_name,
    upper(replace(platform, 'ß', 'SS')) AS platform,
    count(DISTINCT user_id) AS distinct_users
FROM verdicts LEFT JOIN country_lookup ON country = country_id
WHERE stage IS NULL AND event_type = 'init'
GROUP BY ALL
