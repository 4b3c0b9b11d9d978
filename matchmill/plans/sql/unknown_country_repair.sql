SELECT ts::DATE AS event_date,
    CASE WHEN user_id IS NULL THEN 'no_user'
         WHEN NOT has_init THEN 'no_init'
         WHEN home_country = 'UNKNOWN' THEN 'unmapped'
         ELSE 'repaired' END AS outcome,
    home_country AS country_name,
    count(*) AS purchase_count,
    sum(purchase_value) AS revenue
FROM clean_appearances
WHERE user_role = 'buyer' AND ts IS NOT NULL AND arrival_country = 'UNKNOWN'
GROUP BY ALL
