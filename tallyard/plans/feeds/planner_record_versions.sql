-- Every sighting of a record; texts maps each field that is present to its text.
WITH pages AS (
    SELECT pull_id, payload_id, fetched_ts,
           json_extract(TRY_CAST(body AS JSON), '$.records[*]') AS records
    FROM landed_payloads
    WHERE feed = 'planner' AND status_code = 200
), sightings AS (
    SELECT * EXCLUDE (records), unnest(records) AS record, generate_subscripts(records, 1) AS place
    FROM pages
)
SELECT pull_id, payload_id, fetched_ts, place,
       record ->> 'id' AS record_id,
       TRY_CAST(record ->> 'createdTime' AS TIMESTAMP) AS createtime,
       map(json_keys(record, '$.fields'), [
           CASE json_type(field)
               WHEN 'NULL' THEN 'No Value'
               WHEN 'ARRAY'
                   THEN coalesce(array_to_string(json_extract_string(field, '$[*]'), ', '), '')
               ELSE json_extract_string(field, '$')
           END
           FOR field IN json_extract(record, '$.fields.*')
       ]) AS texts
FROM sightings
WHERE record_id IS NOT NULL
