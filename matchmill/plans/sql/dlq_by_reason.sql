SELECT reason,
    coalesce(nullif(regexp_extract(reason, '^(decode|schema|transform):', 1), ''), 'other') AS stage,
    count(*) AS letters,
    count(original_object) AS replayable,
    min(failed_at) AS first_failed_at,
    max(failed_at) AS last_failed_at
FROM letters
GROUP BY reason
