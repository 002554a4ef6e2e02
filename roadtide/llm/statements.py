"""Reference implementations of the dedup reports in DuckDB SQL, over a `documents` table.

These brute-force queries compare strings instead of hashes and are only suitable for small data.
"""

REPEATED_PASSAGES = """
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, encode(coalesce(text, '')) AS content
    FROM documents
), places AS (
    SELECT doc, doc_id, place, content[place : place + 49] AS ahead
    FROM (SELECT *, unnest(generate_series(1, octet_length(content))) AS place FROM docs)
), judged AS (
    SELECT doc, place, hex(ahead[1:1]) AS byte,
        (octet_length(ahead) = 50 AND min(doc_id) OVER (PARTITION BY ahead) < doc_id) IS TRUE
            AS repeated
    FROM places
), covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM judged
), runs AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc ORDER BY place) AS opens
    FROM covered
)
SELECT doc_id,
    count(place) AS n_bytes,
    count(*) FILTER (removed) AS n_removed,
    count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), '')))
        AS kept_sha256
FROM docs LEFT JOIN runs USING (doc)
GROUP BY doc, doc_id
"""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, list_distinct(
        CASE WHEN len(words) < 2 THEN words
        ELSE [pair[1] || ' ' || pair[2] FOR pair IN list_zip(words, words[2:], true)] END
    ) AS shingles
    FROM worded
), postings AS MATERIALIZED (
    SELECT doc, len(shingles) AS size, unnest(shingles) AS shingle FROM docs
), links AS MATERIALIZED (
    SELECT a.doc, b.doc AS other
    FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc, a.size, b.doc, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reach AS (
    SELECT doc, doc_id AS reached FROM docs
    UNION
    SELECT other, reached FROM reach JOIN links USING (doc)
)
SELECT doc_id, len(shingles) AS n_shingles, component_id,
    doc_id IS NOT DISTINCT FROM component_id AS kept
FROM docs JOIN (SELECT doc, min(reached) AS component_id FROM reach GROUP BY doc) USING (doc)
"""
