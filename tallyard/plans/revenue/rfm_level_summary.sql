SELECT rfm_level,
       round_even(avg(recency), 0)::BIGINT AS recency_mean,
       round_even(avg(frequency), 0)::BIGINT AS frequency_mean,
       round_even(avg(monetary), 0)::BIGINT AS monetary_mean,
       count(*) AS customers,
       count(DISTINCT rfm_segment) AS segments
FROM ${rfm_segments}
GROUP BY rfm_level
