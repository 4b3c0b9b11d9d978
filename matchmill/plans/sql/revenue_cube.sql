SELECT grouping(event_date, country_name, product_id)::INTEGER AS rollup_level, event_date, country_name, product_id,
    count(*) AS purchase_count, sum(purchase_value) AS revenue, count(DISTINCT user_id) AS distinct_users
FROM (SELECT *, ts::DATE AS event_date FROM sales)
GROUP BY CUBE (event_date, country_name, product_id)
HAVING count(*) > 0
