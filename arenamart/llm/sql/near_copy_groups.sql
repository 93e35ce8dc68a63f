WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[first:first + 2], ' ') FOR first IN generate_series(1, greatest(len(words) - 2, sign(len(words))))
    ]) AS shingles
    FROM texts
),
postings AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM postings one JOIN postings other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 90 * (one.size + other.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS other_id FROM documents
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
)
SELECT doc_id, len(shingles) AS n_shingles, min(other_id) AS component_id
FROM sets JOIN reached USING (doc_id)
GROUP BY ALL
