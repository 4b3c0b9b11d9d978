-- Each message with its strict JSON value, if it has one, and an object's last value under each key.
-- DuckDB accepts NaN and trailing commas, so those are looked for outside of strings.
WITH texts AS (
    SELECT *, try(decode(payload)) AS text FROM messages
), documents AS (
    SELECT *,
        CASE WHEN json_valid(text)
              AND NOT regexp_matches(regexp_replace(text, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
             THEN text END AS document
    FROM texts
), listed AS (
    SELECT *, list_reverse(json_keys(document)) AS names, list_reverse(json_extract(document, '$.*')) AS contents
    FROM documents
)
SELECT * EXCLUDE (names, contents),
    CASE WHEN json_type(document) = 'OBJECT'
         THEN map_from_entries([(name, contents[list_position(names, name)]) FOR name IN list_distinct(names)])
    END AS fields
FROM listed
