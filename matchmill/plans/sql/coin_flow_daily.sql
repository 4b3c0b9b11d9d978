WITH readings AS (
    SELECT *, info.coin_balance_after_match AS balance FROM match_sides
    WHERE NOT is_self_match AND balance BETWEEN 0 AND 1000000000000
)
SELECT ts::DATE AS event_date, game_tier, count(*) AS balance_changes, count(DISTINCT user_id) AS players,
    sum(greatest(change, 0))::BIGINT AS coins_gained,
    sum(greatest(-change, 0))::BIGINT AS coins_lost,
    sum(change)::BIGINT AS net_coins
FROM (SELECT *, balance - lag(balance) OVER (PARTITION BY user_id ORDER BY ts, event_id) AS change FROM readings)
WHERE change IS NOT NULL
GROUP BY ALL
