WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
               lower(text),
               '[^\x00-\x2F\x3A-\x60\x7B-\xBF\x{2000}-\x{203F}\x{3000}-\x{303F}]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM texts
), shingles AS (
    SELECT DISTINCT doc_id,
           concat_ws(' ', word, lead(word, 1) OVER later, lead(word, 2) OVER later,
                     lead(word, 3) OVER later, lead(word, 4) OVER later) AS shingle
    FROM places
    WINDOW later AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 4, 1)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other_id
    FROM sized AS a JOIN sized AS b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
), reached (doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON reached.other_id = links.doc_id
)
SELECT doc_id, min(other_id) AS class_id,
       (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links,
       doc_id = min(other_id) AS kept
FROM reached
GROUP BY doc_id
