SELECT ts::DATE AS event_date, game_tier, count(*) AS matches,
    list_sort(list(duration))[(count(*) * 50 + 99) // 100] AS p50,
    list_sort(list(duration))[(count(*) * 90 + 99) // 100] AS p90,
    list_sort(list(duration))[(count(*) * 99 + 99) // 100] AS p99
FROM logged_matches
WHERE ts IS NOT NULL AND duration >= 0
GROUP BY ALL
