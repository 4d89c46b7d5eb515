WITH named_audiences AS (
    SELECT * FROM ${newest_listing_entries} WHERE length(name) <= 255
), attributes AS (
    SELECT audience_id,
           coalesce(
               COLUMNS(* EXCLUDE (audience_id, audience_name, cpm, uniques_30d, update_ts)), ''
           )
    FROM audience_map
    QUALIFY row_number() OVER (PARTITION BY audience_id ORDER BY update_ts DESC) = 1
    UNION ALL BY NAME
    SELECT * FROM ${name_attributes} WHERE audience_id NOT IN (SELECT audience_id FROM audience_map)
)
SELECT audience_id, replace(name, chr(9), ' ') AS audience_name, cpm, uniques_30d,
       attributes.* EXCLUDE (audience_id)
FROM named_audiences JOIN attributes USING (audience_id)
