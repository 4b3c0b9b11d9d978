WITH records AS (
    SELECT date_trunc('week', ts)::DATE AS week_start, user_id, count(*) FILTER (won) AS wins, count(*) AS matches,
        string_agg(if(won, 'W', 'L'), '' ORDER BY ts, event_id) AS form
    FROM match_sides WHERE won IS NOT NULL GROUP BY ALL
)
SELECT week_start,
    (row_number() OVER (PARTITION BY week_start ORDER BY wins DESC, matches, user_id))::INTEGER AS player_rank,
    user_id, wins, matches,
    list_max([length(streak) FOR streak IN string_split(form, 'L')]) AS longest_streak
FROM records
WHERE wins > 0
QUALIFY player_rank <= 100
