"""DuckDB reference queries for the corpus jobs that can be fully expressed in SQL. Not designed to scale."""

JACCARD_COMPONENTS = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i : i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2))]) AS shingle
    FROM split WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), sized AS (
    SELECT * FROM shingles JOIN sizes USING (doc_id)
), links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized AS a JOIN sized AS b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 90 * (a.n_shingles + b.n_shingles - count(*))
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT reachable.doc_id, other FROM reachable JOIN links ON links.doc_id = reached
)
SELECT doc_id, n_shingles,
    (SELECT min(reached) FROM reachable WHERE reachable.doc_id = sizes.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
"""

REPEATED_PASSAGES = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
), windows AS (
    SELECT *, if(count(*) OVER ahead = 35, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM placed WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), counted AS (
    SELECT *, count(passage) OVER (PARTITION BY passage) AS occurrences FROM windows
), judged AS (
    SELECT *, max(occurrences) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) > 1 AS removed FROM counted
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""
