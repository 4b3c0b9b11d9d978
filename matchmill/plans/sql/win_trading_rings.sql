WITH RECURSIVE quick AS (
    SELECT unnest([winner, loser]) AS user_id, unnest([loser, winner]) AS partner, unnest([1, 0]) AS won
    FROM logged_matches WHERE loser IS NOT NULL AND duration BETWEEN 0 AND 29
), suspects AS (
    SELECT user_id, partner, sum(won) AS wins FROM quick GROUP BY ALL
    HAVING count(*) >= 3 AND greatest(sum(won), sum(1 - won)) * 10 >= count(*) * 9
), reached(user_id, member) AS (
    SELECT user_id, user_id FROM suspects
    UNION
    SELECT reached.user_id, partner FROM reached JOIN suspects ON suspects.user_id = member
)
SELECT *
FROM (SELECT user_id, min(member) AS ring_id, count(*) AS ring_size FROM reached GROUP BY ALL)
JOIN (SELECT user_id, count(*) AS partners, sum(wins)::BIGINT AS traded_wins FROM suspects GROUP BY ALL) USING (user_id)
