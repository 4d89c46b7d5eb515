WITH boxes AS (
    SELECT home_area, total_value_traded AS x,
           quantile_cont(x, 0.25) OVER area AS q1,
           quantile_cont(x, 0.5) OVER area AS median,
           quantile_cont(x, 0.75) OVER area AS q3
    FROM traders
    WHERE home_area IS NOT NULL AND x IS NOT NULL
    WINDOW area AS (PARTITION BY home_area)
)
SELECT home_area, count(*) AS n,
       least(min(x) FILTER (x >= q1 - 1.5 * (q3 - q1)), q1) AS whisker_low,
       q1, median, q3,
       greatest(max(x) FILTER (x <= q3 + 1.5 * (q3 - q1)), q3) AS whisker_high,
       count(*) FILTER (x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS outliers
FROM boxes
GROUP BY home_area, q1, median, q3
