WITH drops AS (
    SELECT event_id, side FROM match_sides
    WHERE NOT is_self_match AND info.level_after_match IS NOT NULL
    QUALIFY info.level_after_match < lag(info.level_after_match) OVER (PARTITION BY user_id ORDER BY ts, event_id)
)
SELECT * FROM (
    SELECT event_id,
        user_a IS NULL OR user_b IS NULL AS missing_player,
        coalesce(user_a = user_b, false) AS self_match,
        winner IS NULL OR (winner IS DISTINCT FROM user_a AND winner IS DISTINCT FROM user_b) AS foreign_winner,
        event_id IN (SELECT event_id FROM drops WHERE side = 'a') AS a_level_drop,
        event_id IN (SELECT event_id FROM drops WHERE side = 'b') AS b_level_drop
    FROM logged_matches
)
WHERE missing_player OR self_match OR foreign_winner OR a_level_drop OR b_level_drop
