SELECT gb_gc_cn, recency, frequency, monetary FROM ${rfm_measures}
