WITH kept AS (
    SELECT * FROM user_dim_store WHERE uid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY uid ORDER BY batch_id, country_name NULLS LAST, platform NULLS LAST) = 1
), merged AS (
    SELECT coalesce(uid, user_id) AS uid,
        CASE WHEN kept.uid IS NULL THEN 'inserted'
             WHEN coalesce(kept.country_name, 'UNKNOWN') = 'UNKNOWN' AND init.country_name <> 'UNKNOWN' THEN 'updated'
             ELSE 'kept' END AS merge_action,
        if(merge_action = 'kept', kept.country_name, init.country_name) AS country_name,
        if(merge_action = 'kept', kept.platform, init.platform) AS platform
    FROM kept FULL JOIN (SELECT * FROM clean_inits WHERE place = 1) AS init ON uid = user_id
)
SELECT uid, country_name, platform, merge_action FROM merged
