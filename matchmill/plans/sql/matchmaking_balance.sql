WITH games AS (
    SELECT *, user_a_postmatch_info.level_after_match AS level_a, user_b_postmatch_info.level_after_match AS level_b
    FROM logged_matches WHERE loser IS NOT NULL AND level_a >= 0 AND level_b >= 0
)
SELECT game_tier, abs(level_a - level_b) // 5 * 5 AS gap_from,
    count(*) AS matches,
    count(*) FILTER (level_a <> level_b) AS uneven_matches,
    count(*) FILTER (if(winner = user_a, level_a > level_b, level_b > level_a)) AS higher_wins,
    higher_wins / nullif(uneven_matches, 0) AS higher_win_rate,
    median(duration::DOUBLE) FILTER (duration >= 0) AS median_duration
FROM games
GROUP BY 1, 2
