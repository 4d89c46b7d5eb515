SELECT DISTINCT duns, pred_segment, pred_probability FROM ${segment_scores}
