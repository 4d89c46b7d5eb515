SELECT duns,
       if(domestic_ultimate_employee_size >= 0, 1 + len([
           edge FOR edge IN [25, 100, 500, 1000, 5000, 25000, 100000]
           IF domestic_ultimate_employee_size >= edge
       ]), NULL)::INT AS ult_employee_band,
       if(employees_here BETWEEN 0 AND 99999, 1 + len([
           edge FOR edge IN [25, 100, 500, 1000, 5000, 25000] IF employees_here >= edge
       ]), NULL)::INT AS here_band,
       if(domestic_ultimate_revenue >= 0, 1 + len([
           edge FOR edge IN [1, 5, 10, 25, 50, 100, 250, 500, 1000]
           IF domestic_ultimate_revenue >= edge * 1000000
       ]), NULL)::INT AS ult_revenue_band,
       CASE WHEN revenue_us_dollars >= 1000000000 THEN 3
            WHEN revenue_us_dollars >= 5000000 THEN 2
            WHEN revenue_us_dollars >= 0 THEN 1
       END AS revenue_band,
       CASE WHEN employee_count_total > 1000 THEN 3
            WHEN employee_count_total > 20 THEN 2
            WHEN employee_count_total >= 0 THEN 1
       END AS staff_band,
       CASE WHEN employee_count_total >= 5000 THEN 3
            WHEN employee_count_total >= 1000 THEN 2
            WHEN employee_count_total >= 0 THEN 1
       END AS size_band,
       CASE WHEN employee_count_total = 0 THEN if(revenue_us_dollars > 0, 3, NULL)
            WHEN revenue_us_dollars / employee_count_total > 270000 THEN 3
            WHEN revenue_us_dollars / employee_count_total > 70000 THEN 2
            WHEN revenue_us_dollars / employee_count_total > 0 THEN 1
       END AS per_employee_band,
       CASE WHEN year_started = 0 THEN 999
            WHEN year_started <= 2019
            THEN 1 + len([edge FOR edge IN [3, 10, 25, 50] IF 2019 - year_started > edge])
       END::INT AS age_band,
       list_position([0, 4, 5, 6, 7, 8, 9], population_code) AS population_band,
       list_position(['N', 'Y'], minority_owned_indicator) - 1 AS minority_band,
       manufacturing_indicator AS manufacturing_band,
       major_industry_category AS industry_band
FROM firmographics
