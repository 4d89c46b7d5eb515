SELECT gb_gc_cn,
       repeat('0', greatest(2 - length(rev_month), 0)) || rev_month AS month_key,
       business_unit,
       coalesce(sum(revenue), 0)::DOUBLE AS revenue
FROM revenue_lines
WHERE gb_gc_cn IS NOT NULL AND rev_month IS NOT NULL AND business_unit IS NOT NULL
GROUP BY ALL
