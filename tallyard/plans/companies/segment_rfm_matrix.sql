SELECT coalesce(tags.pred_segment, 'Unscored') AS pred_segment,
       coalesce(levels.rfm_level, 'Unrated') AS rfm_level,
       count(*) AS companies,
       count(DISTINCT gb_gc_cn) AS customers
FROM company_master
LEFT JOIN (SELECT DISTINCT duns, pred_segment FROM ${segment_scores}) AS tags USING (duns)
LEFT JOIN ${rfm_segments} AS levels USING (gb_gc_cn)
GROUP BY ALL
