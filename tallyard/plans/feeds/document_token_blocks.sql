WITH tokenized AS (
    SELECT doc_id, regexp_extract_all(text, '[^ \t\n\r\f\v]+') AS words FROM documents
)
SELECT doc_id, block_no, words[block_no * 128 + 1 : block_no * 128 + 128] AS tokens
FROM (SELECT *, unnest(range(len(words) // 128))::INT AS block_no FROM tokenized)
