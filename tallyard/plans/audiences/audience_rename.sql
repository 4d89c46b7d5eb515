WITH winners AS (
    SELECT audience_id, arg_max(new_name, request_id) AS new_name
    FROM audience_requests
    WHERE list_name = 'rename' AND new_name IS NOT NULL
    GROUP BY audience_id
)
SELECT audience_id, client_id, coalesce(new_name, audience_name) AS audience_name,
       expiration_date, rule_json, new_name IS NOT NULL AS renamed
FROM audiences LEFT JOIN winners USING (audience_id)
