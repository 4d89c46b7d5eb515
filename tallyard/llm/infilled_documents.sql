WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS whole, sha256('1:' || doc_id) AS hash,
           regexp_extract_all(coalesce(text, ''), '[A-Za-z]+|[^A-Za-z]') AS units
    FROM documents
), drawn AS (
    SELECT *, len(units) AS n,
           ('0x' || substr(hash, 1, 8))::BIGINT % (len(units) + 1) AS one_cut,
           ('0x' || substr(hash, 9, 8))::BIGINT % (len(units) + 1) AS other_cut,
           CASE WHEN whole = '' OR regexp_matches(whole, '<[PSM]>')
                     OR ('0x' || substr(hash, 17, 8))::BIGINT % 100 >= 90 THEN 'plain'
                WHEN ('0x' || substr(hash, 25, 8))::BIGINT % 100 < 20 THEN 'spm'
                ELSE 'psm' END AS form
    FROM texts
), parts AS (
    SELECT *, least(one_cut, other_cut) AS low, greatest(one_cut, other_cut) AS high,
           coalesce(array_to_string(units[1:low], ''), '') AS head,
           coalesce(array_to_string(units[low + 1:high], ''), '') AS middle,
           coalesce(array_to_string(units[high + 1:n], ''), '') AS tail
    FROM drawn
)
SELECT doc_id, n, form,
       if(form = 'plain', NULL, length(head)) AS prefix_chars,
       if(form = 'plain', NULL, length(middle)) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN '<P>' || head || '<S>' || tail || '<M>' || middle
                        WHEN 'spm' THEN '<S>' || tail || '<P>' || head || '<M>' || middle
                        ELSE whole END) AS output_sha256,
       sha256(whole) AS restored_sha256
FROM parts
