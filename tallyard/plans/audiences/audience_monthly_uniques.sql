WITH shown AS (
    SELECT DISTINCT behavior_id, strftime(hit_ts, '%Y%m01') AS period, profile_id, 0 AS first_ts
    FROM behavior_hits
    WHERE year(hit_ts) = 2019 AND month(hit_ts) BETWEEN 2 AND 7
)
SELECT audience_id, period AS ref_month, count(*) AS monthly_uniques
FROM ${subjects_meeting_rules}
GROUP BY ALL
