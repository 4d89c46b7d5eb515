SELECT behavior_id, strftime(hit_ts, '%Y%m01') AS ref_month,
       count(DISTINCT hit_id) AS hits, count(DISTINCT profile_id) AS monthly_uniques
FROM behavior_hits
WHERE profile_id IS NOT NULL AND behavior_id IS NOT NULL AND hit_ts IS NOT NULL
GROUP BY ALL
