SELECT audience_id,
       (TRY_CAST(body AS JSON) ->> '$.audienceStatsReports[0].uniques')::BIGINT AS monthly_uniques,
       request_arg AS ref_month
FROM landed_payloads
WHERE feed = 'stats' AND status_code = 200 AND json_valid(body)
  AND request_arg IN ('20190201', '20190301', '20190401', '20190501', '20190601', '20190701')
  AND audience_id IN (SELECT audience_id FROM audience_requests WHERE list_name = 'stats')
QUALIFY row_number() OVER (
    PARTITION BY audience_id, request_arg ORDER BY fetched_ts DESC, payload_id DESC
) = 1 AND monthly_uniques <> 0
