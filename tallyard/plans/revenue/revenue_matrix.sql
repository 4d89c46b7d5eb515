SELECT gb_gc_cn,
       coalesce(sum(revenue) FILTER (ut_10 = 'cloud'), 0)::DOUBLE AS cloud,
       coalesce(sum(revenue) FILTER (ut_10 = 'analytics'), 0)::DOUBLE AS analytics,
       coalesce(sum(revenue) FILTER (ut_10 = 'security'), 0)::DOUBLE AS security,
       coalesce(sum(revenue) FILTER (ut_10 = 'storage'), 0)::DOUBLE AS storage,
       coalesce(sum(revenue) FILTER (ut_10 = 'servers'), 0)::DOUBLE AS servers,
       coalesce(sum(revenue) FILTER (ut_10 = 'networks'), 0)::DOUBLE AS networks,
       coalesce(sum(revenue) FILTER (ut_10 = 'automation'), 0)::DOUBLE AS automation,
       coalesce(sum(revenue) FILTER (ut_10 = 'training'), 0)::DOUBLE AS training,
       coalesce(sum(revenue) FILTER (ut_10 NOT IN (
           'cloud', 'analytics', 'security', 'storage',
           'servers', 'networks', 'automation', 'training'
       )), 0)::DOUBLE AS other_units
FROM revenue_lines
WHERE gb_gc_cn IS NOT NULL AND ut_10 IS NOT NULL
GROUP BY gb_gc_cn
