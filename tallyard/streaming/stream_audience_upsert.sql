SELECT audience_id, replace(name, chr(9), ' ') AS audience_name, cpm, uniques_30d, payload_id
FROM ${newest_listing_entries}
