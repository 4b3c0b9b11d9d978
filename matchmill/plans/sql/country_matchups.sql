WITH games AS (
    SELECT coalesce(won.country_name, 'UNKNOWN') AS winning, coalesce(lost.country_name, 'UNKNOWN') AS losing
    FROM logged_matches AS game
    LEFT JOIN timed_inits AS won ON won.user_id = winner AND won.place = 1
    LEFT JOIN timed_inits AS lost ON lost.user_id = loser AND lost.place = 1
    WHERE loser IS NOT NULL AND game.ts IS NOT NULL
)
SELECT least(winning, losing) AS country_low, greatest(winning, losing) AS country_high, count(*) AS matches,
    if(country_low = country_high, NULL, count(*) FILTER (winning < losing)) AS low_wins,
    low_wins / matches AS low_win_rate
FROM games
GROUP BY 1, 2
