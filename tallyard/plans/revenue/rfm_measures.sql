WITH months AS (
    SELECT gb_gc_cn,
           make_date(rev_year::INT, rev_month::INT, 28) AS report_date,
           coalesce(sum(revenue), 0) AS revenue
    FROM revenue_lines
    WHERE gb_gc_cn IS NOT NULL
      AND regexp_full_match(rev_year, '[0-9]{4}')
      AND regexp_full_match(rev_month, '[0-9]{1,2}')
      AND TRY_CAST(rev_month AS INT) BETWEEN 1 AND 12
    GROUP BY ALL
)
SELECT gb_gc_cn,
       ((SELECT max(report_date) FROM months) - max(report_date))::INT AS recency,
       count(*) FILTER (revenue >= 10000) AS frequency,
       (sum(revenue) FILTER (revenue >= 10000))::DOUBLE AS monetary
FROM months
GROUP BY gb_gc_cn
HAVING frequency > 0
