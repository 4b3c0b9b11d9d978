SELECT user_id, count(*) AS matches, count(*) FILTER (won) AS wins, max(ts) AS last_match_ts,
    last(info.level_after_match ORDER BY ts, event_id) FILTER (is_whole) AS last_level,
    last(info.coin_balance_after_match ORDER BY ts, event_id) FILTER (is_whole) AS last_coins
FROM (
    SELECT *, info.level_after_match IS NOT NULL AND info.coin_balance_after_match IS NOT NULL AS is_whole
    FROM match_sides WHERE won IS NOT NULL
)
GROUP BY ALL
