SELECT ts::DATE AS event_date, product_id, count(*) AS purchase_count, sum(purchase_value) AS revenue,
    count(DISTINCT user_id) AS distinct_users
FROM sales
GROUP BY ALL
