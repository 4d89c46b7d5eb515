WITH bands AS (
    UNPIVOT (SELECT DISTINCT * FROM ${firmographic_bands})
    ON COLUMNS(* EXCLUDE (duns)) INTO NAME feature VALUE band
), weights AS (
    SELECT duns,
           [0.1560 * coalesce(product(seg1), 1), 0.1322 * coalesce(product(seg2), 1),
            0.1583 * coalesce(product(seg3), 1), 0.2029 * coalesce(product(seg4), 1),
            0.1706 * coalesce(product(seg5), 1), 0.1799 * coalesce(product(seg6), 1)] AS weights
    FROM (SELECT DISTINCT duns FROM firmographics)
    LEFT JOIN (SELECT * FROM bands JOIN segment_model USING (feature, band)) USING (duns)
    GROUP BY duns
), shares AS (
    SELECT duns,
           [round_even(w / nullif(list_sum(weights), 0) * 1000, 0) / 1000 FOR w IN weights] AS p
    FROM weights
)
SELECT duns,
       list_max(p) AS pred_probability,
       CASE WHEN p[2] = list_max(p) THEN 'Segment A'
            WHEN p[1] = list_max(p) THEN 'Segment B'
            WHEN p[5] = list_max(p) THEN 'Segment C'
            WHEN list_max(p) IS NOT NULL THEN 'Non Target Segment'
       END AS pred_segment,
       p[1] AS seg1_prob, p[2] AS seg2_prob, p[3] AS seg3_prob,
       p[4] AS seg4_prob, p[5] AS seg5_prob, p[6] AS seg6_prob
FROM firmographics JOIN shares USING (duns)
