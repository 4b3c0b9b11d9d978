WITH nested AS (
    SELECT topic_partition, msg_offset, map(list(pointer), list(value ->> '$')) AS text_at FROM raw_values GROUP BY ALL
)
SELECT DISTINCT topic_partition, msg_offset, event_type, ts::DATE AS event_date, ts, user_id, country,
    if(event_type = 'init', coalesce(country_lookup.country_name, 'UNKNOWN'), NULL) AS country_name,
    upper(replace(platform, 'ß', 'SS')) AS platform,
    purchase_value, product_id, user_a, user_b,
    text_at['/winner'] AS winner,
    try_cast(text_at['/game-tier'] AS BIGINT) AS game_tier,
    try_cast(text_at['/duration'] AS BIGINT) AS duration,
    try_cast(text_at['/user-a-postmatch-info/coin-balance-after-match'] AS BIGINT) AS a_coins,
    try_cast(text_at['/user-a-postmatch-info/level-after-match'] AS BIGINT) AS a_level,
    text_at['/user-a-postmatch-info/device'] AS a_device,
    upper(replace(text_at['/user-a-postmatch-info/platform'], 'ß', 'SS')) AS a_platform,
    try_cast(text_at['/user-b-postmatch-info/coin-balance-after-match'] AS BIGINT) AS b_coins,
    try_cast(text_at['/user-b-postmatch-info/level-after-match'] AS BIGINT) AS b_level,
    text_at['/user-b-postmatch-info/device'] AS b_device,
    upper(replace(text_at['/user-b-postmatch-info/platform'], 'ß', 'SS')) AS b_platform
FROM verdicts JOIN nested USING (topic_partition, msg_offset) LEFT JOIN country_lookup ON country = country_id
WHERE stage IS NULL
