SELECT churn_risk, marital_status,
       (row_number() OVER (ORDER BY churn_risk, marital_status))::INT AS group_no,
       coalesce(sum(age), 0)::BIGINT AS age_sum,
       coalesce(sum(children), 0)::BIGINT AS children_sum,
       coalesce(sum(est_income), 0) AS est_income_sum,
       coalesce(sum(days_since_last_trade), 0) AS days_since_last_trade_sum,
       coalesce(sum(total_value_traded), 0) AS total_value_traded_sum
FROM traders
WHERE marital_status IS NOT NULL
GROUP BY churn_risk, marital_status
