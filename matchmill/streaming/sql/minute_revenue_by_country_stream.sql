SELECT date_trunc('minute', ts) AS window_start, window_start + INTERVAL 1 MINUTE AS window_end,
    arrival_country AS country_name, sum(purchase_value) AS revenue
FROM clean_appearances
WHERE user_role = 'buyer' AND ts IS NOT NULL
GROUP BY 1, 3
