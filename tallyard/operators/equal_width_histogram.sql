-- Expects a relation samples (sample_name, x, bins) without nulls.
WITH ranges AS (
    SELECT sample_name, bins,
           min(x) - if(min(x) = max(x), 0.5, 0) AS lo,
           max(x) + if(min(x) = max(x), 0.5, 0) AS hi
    FROM samples
    GROUP BY sample_name, bins
), counts AS (
    SELECT sample_name, least(bins - 1, floor((x - lo) / (hi - lo) * bins)) AS bin_no,
           count(*) AS row_count
    FROM samples JOIN ranges USING (sample_name, bins)
    GROUP BY ALL
)
SELECT sample_name, bin_no::INT AS bin_no,
       lo + bin_no * (hi - lo) / bins AS bin_low,
       lo + (bin_no + 1) * (hi - lo) / bins AS bin_high,
       coalesce(row_count, 0) AS row_count
FROM (SELECT *, unnest(range(bins)) AS bin_no FROM ranges)
LEFT JOIN counts USING (sample_name, bin_no)
