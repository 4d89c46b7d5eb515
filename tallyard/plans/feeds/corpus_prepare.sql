SELECT DISTINCT payload_id,
       if(starts_with(request_arg, 'validation/'), 'validation', 'train') AS split,
       regexp_replace(
           regexp_replace(body, '[\r\n]+', chr(10), 'g'), '\A[ \t\n\f\v]+|[ \t\n\f\v]+\z', '', 'g'
       ) AS clean_text,
       len(regexp_extract_all(clean_text, '[^ \t\n\r\f\v]+')) AS token_count,
       token_count // 128 AS block_count
FROM landed_payloads
WHERE feed = 'agreement' AND body IS NOT NULL
