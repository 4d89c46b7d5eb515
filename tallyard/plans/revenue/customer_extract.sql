SELECT gb_gc_cn, geo_level_2, business_unit, ut_10, rev_year,
       repeat('0', greatest(2 - length(rev_month), 0)) || rev_month AS month_key,
       CASE WHEN regexp_full_match(rev_year, '[0-9]{4}')
             AND regexp_full_match(rev_month, '[0-9]{1,2}')
             AND TRY_CAST(rev_month AS INT) BETWEEN 1 AND 12
            THEN make_date(rev_year::INT, rev_month::INT, 28)
       END AS report_date,
       revenue::DOUBLE AS revenue
FROM revenue_lines
WHERE gb_gc_cn = 'AC0000000'
