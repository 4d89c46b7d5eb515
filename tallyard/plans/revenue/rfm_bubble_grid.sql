SELECT recency, frequency, rfm_level,
       count(*) AS customers,
       sum(monetary::DECIMAL(28, 2))::DOUBLE AS monetary,
       max(monetary) / max(max(monetary)) OVER () AS bubble_size
FROM ${rfm_segments}
GROUP BY recency, frequency, rfm_level
