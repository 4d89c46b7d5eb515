SELECT 'master' AS source, idm_comp, NULL::BIGINT AS line_no, company_name, industry,
       domain_name, geo_level_2
FROM company_master
UNION ALL
SELECT 'market', NULL, line_no, company_name, industry, NULL, NULL
FROM market_names
