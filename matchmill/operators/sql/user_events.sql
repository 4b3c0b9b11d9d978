-- Every init, sale and match of each user, with the user's home country.
SELECT event.*, coalesce(home.country_name, 'UNKNOWN') AS country_name
FROM (
    SELECT user_id, ts, 'init' AS kind, false AS won, 0::DOUBLE AS revenue FROM timed_inits
    UNION ALL SELECT user_id, ts, 'purchase', false, purchase_value FROM sales WHERE user_id IS NOT NULL
    UNION ALL SELECT user_id, ts, 'match', coalesce(won, false), 0 FROM match_sides
) AS event
LEFT JOIN timed_inits AS home ON home.user_id = event.user_id AND home.place = 1
