WITH timely AS (
    SELECT DISTINCT * FROM (
        SELECT true AS is_init, event_id, user_id, time_ms, logged_at, NULL::DOUBLE AS purchase_value FROM init_log
        UNION ALL SELECT false, event_id, user_id, time_ms, logged_at, purchase_value FROM purchase_log
    )
    WHERE user_id IS NOT NULL AND time_ms::HUGEINT * 1000 - epoch_us(logged_at) BETWEEN -600000000 AND 60000000
)
SELECT init.event_id AS init_event_id, init.user_id, epoch_ms(init.time_ms) AS init_ts,
    purchase.event_id AS purchase_event_id, purchase.purchase_value, purchase.time_ms - init.time_ms AS delay_ms
FROM timely AS init
LEFT JOIN timely AS purchase
    ON NOT purchase.is_init AND purchase.user_id = init.user_id
    AND purchase.time_ms BETWEEN init.time_ms AND init.time_ms + 1800000
WHERE init.is_init
QUALIFY row_number() OVER (PARTITION BY init.event_id ORDER BY purchase.time_ms, purchase.event_id) = 1
