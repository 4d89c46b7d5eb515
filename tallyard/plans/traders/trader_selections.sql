WITH shown AS (SELECT trader_id, age, marital_status, homeowner, home_area FROM traders)
SELECT 'older' AS selection, * FROM shown WHERE age > 39
UNION ALL
SELECT 'older_owner', * FROM shown WHERE age > 39 AND homeowner = 'Y'
UNION ALL
SELECT 'unmarried', * FROM shown WHERE marital_status = 'S' OR marital_status = 'D'
UNION ALL
SELECT 'area_range', * FROM shown WHERE home_area BETWEEN 'Elwick' AND 'Imwick'
