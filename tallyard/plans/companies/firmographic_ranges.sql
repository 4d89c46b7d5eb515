WITH ranges (unit, lowest, label) AS (
    VALUES ('employees', 0, 'Less than 25'),
           ('employees', 25, '25 to less than 100'),
           ('employees', 100, '100 to less than 500'),
           ('employees', 500, '500 to less than 1,000'),
           ('employees', 1e3, '1,000 to less than 5,000'),
           ('employees', 5e3, '5,000 to less than 25,000'),
           ('employees', 25e3, '25,000 to less than 100,000'),
           ('employees', 100e3, '100,000 and above'),
           ('dollars', 0, 'Less than $1 mil'),
           ('dollars', 1e6, '$1 mil to less than $5 mil'),
           ('dollars', 5e6, '$5 mil to less than $10 mil'),
           ('dollars', 10e6, '$10 mil to less than $25 mil'),
           ('dollars', 25e6, '$25 mil to less than $50 mil'),
           ('dollars', 50e6, '$50 mil to less than $100 mil'),
           ('dollars', 100e6, '$100 mil to less than $250 mil'),
           ('dollars', 250e6, '$250 mil to less than $500 mil'),
           ('dollars', 500e6, '$500 mil to less than $1 bil'),
           ('dollars', 1e9, '$1 bil and above')
)
SELECT duns,
       (SELECT arg_max(label, lowest) FROM ranges
        WHERE unit = 'employees' AND lowest <= domestic_ultimate_employee_size)
           AS ult_employee_range,
       (SELECT arg_max(label, lowest) FROM ranges
        WHERE unit = 'employees' AND lowest <= employees_here) AS here_range,
       (SELECT arg_max(label, lowest) FROM ranges
        WHERE unit = 'dollars' AND lowest <= domestic_ultimate_revenue) AS ult_revenue_range,
       (SELECT arg_max(label, lowest) FROM ranges
        WHERE unit = 'dollars' AND lowest <= revenue_us_dollars) AS revenue_range
FROM firmographics
