SELECT purchase.event_id, purchase.user_id, purchase_value,
    init.event_id AS init_event_id,
    purchase.time_ms - init.time_ms AS init_age_ms,
    coalesce(country_name, 'UNKNOWN') AS country_name,
    platform
FROM purchase_log AS purchase
LEFT JOIN timed_inits AS init
    ON init.user_id = purchase.user_id
    AND init.time_ms <= if(purchase.time_ms <= 253402300799999, purchase.time_ms, NULL)
QUALIFY row_number() OVER (PARTITION BY purchase.event_id ORDER BY init.time_ms DESC, init.event_id DESC) = 1
