WITH newest AS (
    SELECT record_id,
           coalesce(texts['Planning Status'], '') AS planning_status,
           coalesce(texts['Landing Market'], '') AS landing_market,
           coalesce(texts['Target Geo'], '') AS target_geo,
           coalesce(texts['Event Type'], '') AS event_type,
           coalesce(texts['Event Name'], '') AS event_name,
           coalesce(texts['Start Date'], '') AS start_date,
           coalesce(texts['City and State'], '') AS city_and_state,
           coalesce(texts['Total Cost'], '') AS total_cost,
           coalesce(texts['Objective'], '') AS objective,
           coalesce(texts['Audience Role'], '') AS audience_role,
           coalesce(texts['Originating Team'], '') AS originating_team,
           coalesce(texts['Campaign Code'], '') AS campaign_code,
           coalesce(texts['End Date'], '') AS end_date,
           coalesce(texts['Americas Region and/or Market'], '') AS region_market,
           coalesce(texts['Hub (US only)'], '') AS hub_us_only,
           coalesce(texts['Expected Size'], '') AS expected_size,
           coalesce(texts['2022 EMB #'], '') AS evnt_brief_id,
           createtime,
           coalesce(texts['Delivery Method'], '') AS delivery_method,
           coalesce(texts['Expected Responses'], '') AS expected_responses,
           coalesce(texts['Levers'], '') AS levers,
           coalesce(texts['Quarter'], '') AS quarter
    FROM ${planner_record_versions}
    QUALIFY row_number() OVER (
        PARTITION BY record_id ORDER BY fetched_ts DESC, payload_id DESC, place DESC
    ) = 1
)
SELECT * REPLACE (
    TRY_CAST(regexp_extract(total_cost, '\A[0-9]{1,18}\z') AS BIGINT) AS total_cost,
    TRY_CAST(regexp_extract(expected_responses, '\A[0-9]{1,18}\z') AS BIGINT) AS expected_responses
)
FROM newest
WHERE length(COLUMNS(* EXCLUDE (record_id, createtime))) <= 255
