-- Each document's group of near duplicates, by comparing all that share a shingle.
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), sets AS MATERIALIZED (
    SELECT doc_id, list_distinct(list_transform(
        range(greatest(len(words) - 4, least(len(words), 1))),
        lambda n: array_to_string(words[n + 1 : n + 5], ' ')
    )) AS shingles
    FROM worded
), postings AS MATERIALIZED (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS linked_id
    FROM postings AS one JOIN postings AS other USING (shingle)
    WHERE one.doc_id <> other.doc_id
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
), reach AS (
    SELECT doc_id, doc_id AS reached_id FROM documents
    UNION
    SELECT reach.doc_id, linked_id FROM reach JOIN links ON reached_id = links.doc_id
)
SELECT doc_id, len(shingles) AS n_shingles,
    (SELECT min(reached_id) FROM reach WHERE reach.doc_id = sets.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sets.doc_id) AS n_links
FROM sets
