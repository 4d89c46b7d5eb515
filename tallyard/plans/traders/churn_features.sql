WITH counts AS (
    SELECT name, code, count(*) AS n
    FROM (UNPIVOT traders ON gender, marital_status, homeowner INTO NAME name VALUE code)
    GROUP BY ALL
), learned AS (
    SELECT map(list(name), list(top_code)) AS modes, map(list(name), list(known)) AS codes
    FROM (
        SELECT name, first(code ORDER BY n DESC, code) AS top_code,
               list(code ORDER BY code) AS known
        FROM counts
        GROUP BY name
    )
), filled AS (
    SELECT * REPLACE (
        coalesce(gender, modes['gender']) AS gender,
        coalesce(marital_status, modes['marital_status']) AS marital_status,
        coalesce(homeowner, modes['homeowner']) AS homeowner
    )
    FROM traders, learned
)
SELECT trader_id,
       (dense_rank() OVER (ORDER BY churn_risk) - 1)::INT AS label,
       gender, marital_status, homeowner,
       list_concat(
           [(code = gender)::INT FOR code IN codes['gender']],
           [(code = marital_status)::INT FOR code IN codes['marital_status']],
           [(code = homeowner)::INT FOR code IN codes['homeowner']]
       ) AS one_hot,
       (age - avg(age) OVER ()) / coalesce(nullif(stddev_pop(age) OVER (), 0), 1) AS age_z,
       (children - avg(children) OVER ())
           / coalesce(nullif(stddev_pop(children) OVER (), 0), 1) AS children_z,
       (est_income - avg(est_income) OVER ())
           / coalesce(nullif(stddev_pop(est_income) OVER (), 0), 1) AS est_income_z,
       (days_since_last_trade - avg(days_since_last_trade) OVER ())
           / coalesce(nullif(stddev_pop(days_since_last_trade) OVER (), 0), 1)
           AS days_since_last_trade_z,
       (total_value_traded - avg(total_value_traded) OVER ())
           / coalesce(nullif(stddev_pop(total_value_traded) OVER (), 0), 1) AS total_value_traded_z
FROM filled
