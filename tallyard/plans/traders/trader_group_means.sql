SELECT home_area, count(*) AS trader_count, avg(age) AS age_mean, avg(children) AS children_mean,
       avg(est_income) AS est_income_mean,
       avg(days_since_last_trade) AS days_since_last_trade_mean,
       avg(total_value_traded) AS total_value_traded_mean
FROM traders
WHERE home_area IS NOT NULL
GROUP BY home_area
