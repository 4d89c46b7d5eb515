SELECT pull_id, record_id,
       coalesce(texts['Planning Status'], '') AS planning_status,
       coalesce(texts['Landing Market'], '') AS landing_market
FROM ${planner_record_versions}
WHERE pull_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY pull_id, record_id ORDER BY fetched_ts DESC, payload_id DESC, place DESC
) = 1
