WITH counted AS (
    SELECT date_trunc('hour', make_timestamp(epoch_us(logged_at))) AS hour_start, count(DISTINCT event_id) AS bought
    FROM purchase_log GROUP BY ALL
), series AS (
    SELECT hour_start, coalesce(bought, 0) AS purchase_count
    FROM (SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM counted)
    LEFT JOIN counted USING (hour_start)
), usual AS (
    SELECT hour_start + to_days(later::INTEGER) AS hour_start,
        median(purchase_count)::BIGINT AS baseline, mad(purchase_count)::BIGINT AS spread
    FROM (SELECT *, unnest(range(1, 8)) AS later FROM series)
    GROUP BY 1 HAVING count(*) = 7
)
SELECT hour_start, purchase_count, baseline, spread,
    CASE WHEN abs(purchase_count - baseline) <= greatest(5 * spread, baseline / 2, 5) THEN 'normal'
         WHEN purchase_count > baseline THEN 'spike'
         WHEN purchase_count < baseline THEN 'drop' END AS verdict
FROM series LEFT JOIN usual USING (hour_start)
