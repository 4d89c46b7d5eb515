SELECT request_arg AS address,
       count(DISTINCT payload_id) AS probes,
       last(status_code ORDER BY fetched_ts, payload_id) AS reply_code,
       if(reply_code = 250, 'Success', 'Bad') AS verdict
FROM landed_payloads
WHERE feed = 'mailbox' AND request_arg IS NOT NULL
GROUP BY request_arg
