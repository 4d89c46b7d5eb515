SELECT audience_id, count(profile_id) AS reach,
       count(profile_id) FILTER (
           profile_id IN (SELECT profile_id FROM behavior_hits WHERE behavior_id = 1001)
       ) AS narrowed_reach
FROM audiences LEFT JOIN ${audience_members} USING (audience_id)
GROUP BY audience_id
