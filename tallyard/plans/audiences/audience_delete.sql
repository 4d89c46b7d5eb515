SELECT *
FROM audiences
ANTI JOIN (SELECT audience_id FROM audience_requests WHERE list_name = 'delete') USING (audience_id)
