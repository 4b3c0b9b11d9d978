SELECT date_trunc('minute', ts) AS window_start, home_country AS country_name,
    count(*) FILTER (user_role = 'buyer') AS purchase_count,
    sum(purchase_value) AS revenue,
    count(DISTINCT user_id) FILTER (user_role = 'buyer') AS distinct_users,
    count(*) FILTER (user_role <> 'buyer') // (1 + grouping(home_country)) AS matches
FROM clean_appearances
WHERE ts IS NOT NULL
GROUP BY window_start, ROLLUP (home_country)
