WITH history AS (
    SELECT request_id, list_name, audience_id, new_name, audience_name,
           audience_name IS NULL OR count(*) FILTER (list_name = 'delete') OVER earlier > 0 AS gone,
           last_value(if(list_name = 'rename', new_name, NULL) IGNORE NULLS) OVER earlier
               AS earlier_name
    FROM audience_requests LEFT JOIN audiences USING (audience_id)
    WHERE list_name IN ('delete', 'rename', 'expire')
    WINDOW earlier AS (
        PARTITION BY audience_id ORDER BY request_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT request_id, list_name, audience_id,
       CASE WHEN gone THEN 'not_found'
            WHEN list_name = 'rename' AND new_name IS NULL THEN 'skipped'
            ELSE 'applied'
       END AS outcome,
       if(gone, NULL, coalesce(earlier_name, audience_name)) AS name_before
FROM history
