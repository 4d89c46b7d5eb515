WITH samples AS (
    SELECT unnest(['recency', 'frequency', 'monetary']) AS sample_name,
           unnest([recency, frequency, monetary]) AS x,
           50 AS bins
    FROM ${rfm_measures}
)
SELECT * RENAME (sample_name AS measure) FROM ${equal_width_histogram}
