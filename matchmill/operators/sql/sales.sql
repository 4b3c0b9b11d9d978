-- Logged purchases with a usable time and a price, once each, with the buyer's home country.
SELECT sale.event_id, sale.user_id, product_id, purchase_value, sale.time_ms, epoch_ms(sale.time_ms) AS ts,
    coalesce(home.country_name, 'UNKNOWN') AS country_name
FROM (
    SELECT DISTINCT * FROM purchase_log
    WHERE time_ms BETWEEN 0 AND 253402300799999 AND purchase_value >= 0 AND isfinite(purchase_value)
) AS sale
LEFT JOIN timed_inits AS home ON home.user_id = sale.user_id AND home.place = 1
