WITH members AS (
    SELECT ts::DATE AS event_date, country_name, platform, user_id, min(broker_ts::DATE) AS load_date
    FROM clean_inits GROUP BY ALL
), loads AS (
    SELECT load_date, event_date, country_name, platform, count(*) AS added_users FROM members GROUP BY ALL
)
SELECT *, (sum(added_users) OVER so_far)::BIGINT AS distinct_users, row_number() OVER so_far > 1 AS is_restatement
FROM loads
WINDOW so_far AS (PARTITION BY event_date, country_name, platform ORDER BY load_date)
