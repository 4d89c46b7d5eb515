SELECT pred_segment, count(*) AS row_count, count(DISTINCT duns) AS businesses
FROM ${segment_scores}
WHERE pred_segment IS NOT NULL
GROUP BY pred_segment
