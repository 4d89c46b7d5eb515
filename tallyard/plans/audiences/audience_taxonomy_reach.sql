SELECT audience_type, testing_personalization, vend_dscr,
       count(DISTINCT audience_id) AS audience_count,
       count(profile_id) AS gross_reach,
       count(DISTINCT profile_id) AS net_reach
FROM ${audience_taxonomy} LEFT JOIN ${audience_members} USING (audience_id)
GROUP BY ALL
