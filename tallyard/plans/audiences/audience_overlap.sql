WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY audience_id) AS reach FROM ${audience_members}
)
SELECT a.audience_id, b.audience_id AS other_id, a.reach, b.reach AS other_reach, count(*) AS shared,
       count(*) / (a.reach + b.reach - count(*)) AS similarity
FROM members AS a JOIN members AS b ON a.profile_id = b.profile_id AND a.audience_id < b.audience_id
GROUP BY a.audience_id, b.audience_id, a.reach, b.reach
HAVING shared >= 10 AND similarity >= 0.5
