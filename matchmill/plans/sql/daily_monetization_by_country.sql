SELECT ts::DATE AS event_date, country_name,
    count(DISTINCT user_id) AS active_users,
    count(DISTINCT user_id) FILTER (kind = 'purchase') AS paying_users,
    sum(revenue) AS revenue,
    paying_users / active_users AS conversion,
    sum(revenue) / active_users AS revenue_per_user,
    sum(revenue) / nullif(paying_users, 0) AS revenue_per_payer
FROM user_events
GROUP BY 1, 2
