WITH texts AS (
    SELECT doc_id, regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM texts
), phrases AS (
    SELECT doc_id, place,
           concat_ws(' ', word, lead(word, 1) OVER later, lead(word, 2) OVER later,
                     lead(word, 3) OVER later, '') AS phrase
    FROM places
    WINDOW later AS (PARTITION BY doc_id ORDER BY place)
), mentions AS (
    SELECT doc_id, place,
           CASE WHEN phrase LIKE 'gnu general public license %' THEN 'gpl'
                WHEN phrase LIKE 'apache license %' THEN 'apache'
                WHEN phrase LIKE 'cc by %' THEN 'cc-by'
                WHEN phrase LIKE 'mit license %' THEN 'mit'
           END AS label
    FROM phrases
    WHERE label IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base,
       min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN mentions USING (doc_id)
GROUP BY doc_id, n_words
