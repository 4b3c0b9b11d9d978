WITH attributed AS (
    SELECT product_id, sale.user_id, purchase_value,
        CASE WHEN game.event_id IS NULL THEN 'no_match' WHEN won IS NULL THEN 'undecided'
             WHEN won THEN 'win' ELSE 'loss' END AS last_result
    FROM sales AS sale
    LEFT JOIN match_sides AS game
        ON game.user_id = sale.user_id AND game.time_ms BETWEEN sale.time_ms - 600000 AND sale.time_ms
    WHERE sale.user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sale.event_id ORDER BY game.time_ms DESC, game.event_id DESC) = 1
)
SELECT product_id, last_result, count(*) AS purchase_count, sum(purchase_value) AS revenue,
    count(DISTINCT user_id) AS distinct_users
FROM attributed
GROUP BY ALL
