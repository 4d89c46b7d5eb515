WITH classes AS (
    SELECT churn_risk, stddev_samp(est_income) * pow(count(est_income), -0.2) AS h,
           min(est_income) - 2 * h AS lo, max(est_income) + 2 * h AS hi
    FROM traders
    GROUP BY churn_risk
    HAVING count(DISTINCT est_income) > 1
), grid AS (
    SELECT churn_risk, h, point_no, lo + point_no * ((hi - lo) / 99) AS x
    FROM (SELECT *, unnest(range(100))::INT AS point_no FROM classes)
), curves AS (
    SELECT churn_risk, point_no, x,
           avg(exp(-pow((x - est_income) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS height
    FROM grid JOIN traders USING (churn_risk)
    GROUP BY ALL
)
SELECT churn_risk, point_no, x, if(height < 1e-100, 0, height) AS density FROM curves
