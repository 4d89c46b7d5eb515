SELECT behavior_id, strftime(hit_ts, '%Y%m01') AS ref_month,
       count(DISTINCT profile_id) AS monthly_uniques
FROM behavior_hits
WHERE profile_id IS NOT NULL AND behavior_id IS NOT NULL
  AND year(hit_ts) = 2019 AND month(hit_ts) BETWEEN 2 AND 7
GROUP BY ALL
