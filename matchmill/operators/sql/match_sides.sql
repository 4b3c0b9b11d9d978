-- One row per different, non-null player of each match with a usable time.
SELECT *, coalesce(user_a = user_b, false) AS is_self_match, if(loser IS NULL, NULL, user_id = winner) AS won
FROM (
    SELECT *, 'a' AS side, user_a AS user_id, user_a_postmatch_info AS info FROM logged_matches
    UNION ALL
    SELECT *, 'b', user_b, user_b_postmatch_info FROM logged_matches WHERE user_b IS DISTINCT FROM user_a
)
WHERE user_id IS NOT NULL AND ts IS NOT NULL
