WITH shown AS (
    SELECT DISTINCT behavior_id, 'all' AS period, profile_id, 0 AS first_ts FROM behavior_hits
)
SELECT audience_id, profile_id FROM ${subjects_meeting_rules}
