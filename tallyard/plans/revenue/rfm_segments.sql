WITH ranked AS (
    SELECT *,
           greatest(count(*) OVER () - 1, 1) AS last_position,
           row_number() OVER (ORDER BY recency, gb_gc_cn) - 1 AS by_recency,
           row_number() OVER (ORDER BY frequency, gb_gc_cn) - 1 AS by_frequency,
           quantile_cont(monetary, [0.25, 0.5, 0.75]) OVER () AS edges
    FROM ${rfm_measures}
), scored AS (
    SELECT gb_gc_cn, recency, frequency, monetary,
           (5 - greatest(1, ceil(4 * by_recency / last_position)))::INT AS r,
           greatest(1, ceil(4 * by_frequency / last_position))::INT AS f,
           1 + (edges[1] < monetary)::INT + (edges[2] < monetary)::INT
             + (edges[3] < monetary)::INT AS m
    FROM ranked
)
SELECT *,
       concat(r, f, m) AS rfm_segment,
       r + f + m AS rfm_score,
       CASE r + f + m
           WHEN 3 THEN 'Require Activation'
           WHEN 4 THEN 'Needs Attention'
           WHEN 5 THEN 'Promising'
           WHEN 6 THEN 'Potential'
           WHEN 7 THEN 'Loyal'
           WHEN 8 THEN 'Champions'
           ELSE 'Can''t Loose Them'
       END AS rfm_level
FROM scored
