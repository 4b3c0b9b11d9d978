WITH products AS (
    SELECT date_trunc('week', ts)::DATE AS week_start, country_name, product_id,
        count(*) AS purchase_count, sum(purchase_value) AS revenue
    FROM sales WHERE product_id IS NOT NULL GROUP BY ALL
)
SELECT week_start, country_name,
    (row_number() OVER (market ORDER BY purchase_count DESC, product_id))::INTEGER AS product_rank,
    product_id, purchase_count, revenue,
    revenue / nullif(sum(revenue) OVER market, 0) AS revenue_share
FROM products
WINDOW market AS (PARTITION BY week_start, country_name)
QUALIFY product_rank <= 3
