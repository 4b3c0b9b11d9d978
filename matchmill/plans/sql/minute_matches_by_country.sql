SELECT date_trunc('minute', ts) AS window_start, window_start + INTERVAL 1 MINUTE AS window_end,
    home_country AS country_name, count(*) AS matches
FROM clean_appearances
WHERE user_role <> 'buyer' AND ts IS NOT NULL
GROUP BY 1, 3
