-- Needs a table shown (behavior_id, period, profile_id, first_ts).
WITH RECURSIVE items (audience_id, place, item, source, target) AS (
    SELECT audience_id, '', TRY_CAST(rule_json AS JSON), 'start', 'end' FROM audiences
    UNION ALL
    SELECT audience_id, place || '/' || item_no, children[item_no],
           if(item_no IN ands, place || '/' || item_no, source),
           coalesce(place || '/' || list_min([later FOR later IN ands IF later > item_no]), target)
    FROM (
        SELECT *, generate_subscripts(children, 1) AS item_no,
               [n FOR n IN range(2, len(children) + 1) IF (children[n] ->> 'operator') = 'AND']
                   AS ands
        FROM (SELECT *, json_extract(item, '$.component[*]') AS children FROM items)
    )
), closed AS MATERIALIZED (
    SELECT audience_id, period, profile_id, source, target, first_ts
    FROM items
    JOIN shown ON behavior_id = (item ->> '$.complexAudienceBehavior.behavior.id')::BIGINT
    WHERE place <> '' AND coalesce(json_array_length(item, '$.component'), 0) = 0
      AND profile_id IS NOT NULL
), reached (audience_id, period, profile_id, source, since) AS (
    SELECT audience_id, period, profile_id, target, first_ts FROM closed WHERE source = 'start'
    UNION
    SELECT audience_id, period, profile_id, target, greatest(since, first_ts)
    FROM reached JOIN closed USING (audience_id, period, profile_id, source)
)
SELECT audience_id, period, profile_id, min(since) AS since
FROM reached
WHERE source = 'end'
GROUP BY ALL
