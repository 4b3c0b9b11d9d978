-- Logged matches, once each. The time is null unless usable, and the loser unless the match is decided.
SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(logged_at)) AS logged_at),
    epoch_ms(if(time_ms BETWEEN 0 AND 253402300799999, time_ms, NULL)) AS ts,
    CASE WHEN user_a <> user_b AND winner = user_a THEN user_b
         WHEN user_a <> user_b AND winner = user_b THEN user_a END AS loser
FROM match_log
