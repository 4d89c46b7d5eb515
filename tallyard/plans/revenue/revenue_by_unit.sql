SELECT 'business_unit' AS dimension, business_unit AS unit,
       coalesce(sum(revenue), 0)::DOUBLE AS revenue
FROM revenue_lines
WHERE business_unit IS NOT NULL
GROUP BY business_unit
UNION ALL
SELECT 'ut_10', ut_10, coalesce(sum(revenue), 0)::DOUBLE
FROM revenue_lines
WHERE ut_10 IS NOT NULL
GROUP BY ut_10
