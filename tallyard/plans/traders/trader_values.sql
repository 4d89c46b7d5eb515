UNPIVOT (
    SELECT trader_id, churn_risk, age::DOUBLE AS age, children::DOUBLE AS children,
           est_income, days_since_last_trade, total_value_traded
    FROM traders
)
ON COLUMNS(* EXCLUDE (trader_id, churn_risk)) INTO NAME column_name VALUE x
