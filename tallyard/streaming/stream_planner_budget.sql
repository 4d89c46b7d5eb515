WITH newest AS (
    SELECT coalesce(texts['Planning Status'], '') AS planning_status,
           TRY_CAST(regexp_extract(texts['Total Cost'], '\A[0-9]{1,18}\z') AS BIGINT) AS cost
    FROM ${planner_record_versions}
    QUALIFY row_number() OVER (
        PARTITION BY record_id ORDER BY fetched_ts DESC, payload_id DESC, place DESC
    ) = 1
)
SELECT planning_status, count(*) AS event_count, coalesce(sum(cost), 0)::BIGINT AS total_cost
FROM newest
GROUP BY planning_status
