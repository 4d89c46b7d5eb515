SELECT audience_id,
       unnest(['20190201', '20190301', '20190401', '20190501', '20190601', '20190701']) AS ref_month
FROM audience_requests
WHERE list_name = 'stats' AND audience_id IS NOT NULL
EXCEPT
SELECT audience_id, ref_month FROM ${monthly_uniques_report}
