WITH RECURSIVE profiles AS MATERIALIZED (
    SELECT client_id, list(audience_id) AS own
    FROM ${audience_members} JOIN audiences USING (audience_id)
    GROUP BY client_id, profile_id
), memberships AS MATERIALIZED (
    SELECT client_id, own, unnest(own) AS audience_id FROM profiles
), steps (client_id, picked, added_reach) AS (
    SELECT DISTINCT client_id, []::BIGINT[], 0::BIGINT FROM profiles
    UNION ALL
    SELECT client_id, list_append(picked, audience_id), count(*)
    FROM steps JOIN memberships USING (client_id)
    WHERE len(picked) < 20 AND NOT list_has_any(own, picked)
    GROUP BY client_id, picked, audience_id
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY count(*) DESC, audience_id) = 1
)
SELECT client_id, len(picked)::INT AS pick_no, picked[-1] AS audience_id,
       (SELECT count(*) FROM memberships WHERE memberships.audience_id = picked[-1]) AS reach,
       added_reach,
       (sum(added_reach) OVER (PARTITION BY client_id ORDER BY len(picked)))::BIGINT AS total_reach,
       total_reach / (SELECT count(*) FROM profiles WHERE profiles.client_id = steps.client_id)
           AS reach_share
FROM steps
WHERE len(picked) > 0
