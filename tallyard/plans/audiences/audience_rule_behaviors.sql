WITH RECURSIVE items (audience_id, place, item) AS (
    SELECT audience_id, []::BIGINT[], TRY_CAST(rule_json AS JSON) FROM audiences
    UNION ALL
    SELECT audience_id, list_append(place, generate_subscripts(children, 1)), unnest(children)
    FROM (SELECT *, json_extract(item, '$.component[*]') AS children FROM items)
)
SELECT audience_id,
       (item ->> '$.complexAudienceBehavior.behavior.id')::BIGINT AS behavior_id,
       last(item ->> '$.complexAudienceBehavior.behavior.name' ORDER BY place) AS behavior_name,
       count(*) AS uses
FROM items
WHERE len(place) > 0 AND coalesce(json_array_length(item, '$.component'), 0) = 0
GROUP BY ALL
