"""Reference DuckDB SQL for the text queries, written for clarity rather than scale."""

JACCARD_GROUPS = r"""
WITH RECURSIVE
words AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'
           ) AS words
    FROM documents
),
placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM words
),
shingles AS (
    SELECT DISTINCT doc_id,
           concat_ws(' ', word, lead(word, 1) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w, lead(word, 4) OVER w)
               AS shingle
    FROM placed
    WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 4, 1)
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
common AS (
    SELECT a.doc_id AS a_id, b.doc_id AS b_id, count(*) AS shared
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT a_id, b_id
    FROM common JOIN sizes a ON a.doc_id = a_id JOIN sizes b ON b.doc_id = b_id
    WHERE 100 * shared >= 75 * (a.n_shingles + b.n_shingles - shared)
),
reached AS (
    SELECT doc_id, doc_id AS other FROM sizes
    UNION
    SELECT doc_id, b_id FROM reached JOIN links ON other = a_id
)
SELECT doc_id, n_shingles, min(other) AS component_id
FROM reached JOIN sizes USING (doc_id)
GROUP BY doc_id, n_shingles
"""
