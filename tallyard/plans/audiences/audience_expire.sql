SELECT * REPLACE (if(listed, '06/01/2019', expiration_date) AS expiration_date)
FROM (
    SELECT *, EXISTS (
        SELECT 1 FROM audience_requests AS request
        WHERE list_name = 'expire' AND request.audience_id = audiences.audience_id
    ) AS listed
    FROM audiences
)
