SELECT user_id, country_name, min(ts) AS first_seen, max(ts) AS last_seen,
    count(DISTINCT ts::DATE) AS active_days,
    count(*) FILTER (kind = 'init') AS inits,
    count(*) FILTER (kind = 'match') AS matches,
    count(*) FILTER (won) AS wins,
    count(*) FILTER (kind = 'purchase') AS purchases,
    sum(revenue) AS revenue
FROM user_events
GROUP BY ALL
