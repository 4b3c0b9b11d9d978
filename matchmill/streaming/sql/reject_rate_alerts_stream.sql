SELECT time_bucket(INTERVAL 10 MINUTE, broker_ts) AS window_start, window_start + INTERVAL 10 MINUTE AS window_end,
    count(*) AS processed,
    count(*) FILTER (stage IS NULL) AS clean,
    count(*) FILTER (stage = 'decode') AS decode_failures,
    count(*) FILTER (stage = 'schema') AS schema_failures,
    count(*) FILTER (stage = 'transform') AS transform_failures,
    count(stage) / count(*) AS reject_rate,
    count(*) >= 20 AND count(stage) * 5 > count(*) AS alert
FROM verdicts
GROUP BY 1
