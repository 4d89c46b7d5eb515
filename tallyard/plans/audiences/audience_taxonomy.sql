WITH named_audiences AS (SELECT audience_id, audience_name AS name FROM audiences)
SELECT * FROM ${name_attributes}
