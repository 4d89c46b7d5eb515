WITH pages AS (
    SELECT payload_id, fetched_ts, json_extract(TRY_CAST(body AS JSON), '$.Audience[*]') AS entries
    FROM landed_payloads
    WHERE feed = 'listing' AND status_code = 200
), entries AS (
    SELECT payload_id, fetched_ts, unnest(entries) AS entry,
           generate_subscripts(entries, 1) AS place
    FROM pages
)
SELECT TRY_CAST(entry ->> 'id' AS BIGINT) AS audience_id,
       entry ->> 'name' AS name,
       if((entry ->> 'purchased') = 'N', 0, (entry ->> 'effectiveCPM')::DOUBLE) AS cpm,
       (entry ->> 'uniques')::DOUBLE AS uniques_30d,
       payload_id
FROM entries
WHERE regexp_full_match(entry ->> 'id', '-?[0-9]+') AND audience_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY audience_id ORDER BY fetched_ts DESC, payload_id DESC, place DESC
) = 1
