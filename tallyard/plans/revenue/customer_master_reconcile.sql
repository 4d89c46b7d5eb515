WITH master AS (
    SELECT gb_gc_cn, count(*) AS companies FROM company_master GROUP BY gb_gc_cn
), report AS (
    SELECT gb_gc_cn, count(*) AS line_count, coalesce(sum(revenue), 0)::DOUBLE AS revenue
    FROM revenue_lines
    GROUP BY gb_gc_cn
)
SELECT gb_gc_cn,
       CASE WHEN companies > 0 AND line_count > 0 THEN 'both'
            WHEN companies > 0 THEN 'master_only'
            ELSE 'revenue_only'
       END AS presence,
       companies, line_count, revenue
FROM master FULL JOIN report USING (gb_gc_cn)
WHERE gb_gc_cn IS NOT NULL
ORDER BY gb_gc_cn
