WITH RECURSIVE pages AS (
    SELECT pull_id, request_arg AS token, TRY_CAST(body AS JSON) ->> 'offset' AS next_token,
           coalesce(json_array_length(TRY_CAST(body AS JSON), '$.records'), 0)::BIGINT AS records
    FROM landed_payloads
    WHERE feed = 'planner' AND status_code = 200 AND json_valid(body)
    QUALIFY row_number() OVER (
        PARTITION BY pull_id, request_arg ORDER BY fetched_ts DESC, payload_id DESC
    ) = 1
), walks (pull_id, token, visited, record_count) AS (
    SELECT DISTINCT pull_id, '0', []::VARCHAR[], 0::BIGINT
    FROM landed_payloads
    WHERE feed = 'planner' AND pull_id IS NOT NULL
    UNION ALL
    SELECT pull_id, next_token, list_append(visited, token), record_count + records
    FROM walks JOIN pages USING (pull_id, token)
    WHERE NOT list_contains(visited, token)
)
SELECT pull_id,
       CASE WHEN token IS NULL THEN 'complete'
            WHEN list_contains(visited, token) THEN 'loop'
            ELSE 'broken'
       END AS outcome,
       len(visited) AS page_count,
       record_count
FROM walks
QUALIFY row_number() OVER (PARTITION BY pull_id ORDER BY len(visited) DESC) = 1
