WITH per_second AS (
    SELECT topic, date_trunc('second', broker_ts) AS began, count(*) AS arrived FROM messages GROUP BY ALL
), per_minute AS (
    SELECT topic, date_trunc('minute', began) AS began, sum(arrived)::BIGINT AS arrived, max(arrived) AS burst
    FROM per_second GROUP BY 1, 2
)
SELECT topic, began::DATE AS arrival_date,
    sum(arrived)::BIGINT AS messages,
    first(began ORDER BY arrived DESC, began) AS peak_minute,
    max(arrived) AS peak_minute_messages,
    max(burst) AS peak_second_messages,
    list_sort(list_resize(list(arrived), 1440, 0))[1368] AS p95_minute_messages,
    max(arrived) * 1440 / sum(arrived) AS peak_to_mean
FROM per_minute
GROUP BY ALL
