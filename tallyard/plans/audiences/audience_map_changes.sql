WITH former AS (
    SELECT * FROM audience_map
    QUALIFY row_number() OVER (PARTITION BY audience_id ORDER BY update_ts DESC) = 1
), fresh AS ${refreshed_map_without_time}
SELECT audience_id,
       CASE WHEN former.audience_id IS NULL THEN 'added'
            WHEN fresh.audience_id IS NULL THEN 'removed'
            WHEN former.audience_name IS DISTINCT FROM fresh.audience_name THEN 'renamed'
            WHEN former.cpm IS DISTINCT FROM fresh.cpm THEN 'repriced'
       END AS change,
       former.audience_name AS old_name, fresh.audience_name AS new_name,
       former.cpm AS old_cpm, fresh.cpm AS new_cpm
FROM former FULL JOIN fresh USING (audience_id)
WHERE change IS NOT NULL
