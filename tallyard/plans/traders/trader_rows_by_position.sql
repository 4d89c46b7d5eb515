SELECT row_number() OVER (ORDER BY total_value_traded NULLS LAST, trader_id) - 1 AS row_position,
       trader_id, churn_risk, total_value_traded
FROM traders
QUALIFY row_position >= count(*) OVER () // 4 AND row_position < 3 * count(*) OVER () // 4
