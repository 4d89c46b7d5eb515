WITH cells AS (
    SELECT *, min(x) OVER measure AS lo, max(x) OVER measure AS hi,
           list_position(['est_income', 'days_since_last_trade', 'total_value_traded'], column_name)
               AS axis
    FROM ${trader_values}
    WINDOW measure AS (PARTITION BY column_name)
), bins AS (
    SELECT *, if(lo = hi, 0, least(19, floor((x - lo) / (hi - lo) * 20)))::INT AS bin FROM cells
)
SELECT x.column_name AS x_column, y.column_name AS y_column, x.bin AS x_bin, y.bin AS y_bin,
       count(*) FILTER (x.churn_risk = 'High') AS high_count,
       count(*) FILTER (x.churn_risk = 'Medium') AS medium_count,
       count(*) FILTER (x.churn_risk = 'Low') AS low_count
FROM bins AS x JOIN bins AS y ON x.trader_id = y.trader_id AND x.axis < y.axis
GROUP BY ALL
