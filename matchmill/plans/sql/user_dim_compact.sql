SELECT uid, country_name, platform, batch_id,
    count(DISTINCT [country_name, platform]) OVER (PARTITION BY uid) AS versions
FROM user_dim_store
WHERE uid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY uid ORDER BY batch_id, country_name NULLS LAST, platform NULLS LAST) = 1
