SELECT column_name, count(*) AS n, count(DISTINCT x) AS distinct_values,
       avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
       quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3,
       max(x) AS max_value
FROM ${transaction_values}
GROUP BY column_name
