WITH entrants AS (
    SELECT *, time_ms + 168 * 3600000 AS deadline FROM timed_inits WHERE place = 1
), players AS (
    SELECT *, (SELECT min(game.time_ms) FROM match_sides AS game
               WHERE game.user_id = entrants.user_id
                 AND game.time_ms BETWEEN entrants.time_ms AND deadline) AS played_ms
    FROM entrants
), buyers AS (
    SELECT *, (SELECT min(sale.time_ms) FROM sales AS sale
               WHERE sale.user_id = players.user_id AND sale.time_ms BETWEEN played_ms AND deadline) AS bought_ms
    FROM players
)
SELECT date_trunc('week', ts)::DATE AS cohort_week, platform,
    count(*) AS entered, count(played_ms) AS played, count(bought_ms) AS bought,
    avg((bought_ms - time_ms) / 1000) AS mean_seconds_to_buy
FROM buyers
GROUP BY ALL
