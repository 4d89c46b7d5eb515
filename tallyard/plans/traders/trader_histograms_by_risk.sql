WITH samples AS (
    SELECT [churn_risk, column_name] AS sample_name, x, 15 AS bins FROM ${trader_values}
)
SELECT sample_name[1] AS churn_risk, sample_name[2] AS column_name, * EXCLUDE (sample_name)
FROM ${equal_width_histogram}
