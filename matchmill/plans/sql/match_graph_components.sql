-- Every player takes the smallest label among their neighbours, until none changes.
WITH RECURSIVE links AS (
    SELECT DISTINCT unnest([user_a, user_b]) AS one, unnest([user_b, user_a]) AS other FROM match_log
), labelled(user_id, label) USING KEY (user_id) AS (
    SELECT DISTINCT one, one FROM links WHERE one IS NOT NULL
    UNION ALL
    SELECT other, min(changed.label)
    FROM labelled AS changed
    JOIN links ON one = changed.user_id
    JOIN recurring.labelled AS held ON held.user_id = other AND changed.label < held.label
    GROUP BY other
)
SELECT user_id, label AS component_id, count(*) OVER (PARTITION BY label) AS component_size FROM labelled
