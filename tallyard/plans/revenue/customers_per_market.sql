WITH paying AS (
    SELECT gb_gc_cn, geo_level_2
    FROM revenue_lines
    WHERE gb_gc_cn IS NOT NULL AND geo_level_2 IS NOT NULL
    GROUP BY gb_gc_cn, geo_level_2
    HAVING sum(revenue) >= 0.001
)
SELECT (row_number() OVER (ORDER BY count(*) DESC, geo_level_2))::INT AS market_rank,
       geo_level_2,
       count(*) AS customers
FROM paying
GROUP BY geo_level_2
QUALIFY market_rank <= 10
