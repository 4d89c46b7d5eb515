WITH shown AS (
    SELECT behavior_id, 'all' AS period, profile_id, min(hit_ts) AS first_ts
    FROM behavior_hits
    WHERE hit_ts IS NOT NULL
    GROUP BY ALL
)
SELECT audience_id, profile_id, since AS entered_ts FROM ${subjects_meeting_rules}
