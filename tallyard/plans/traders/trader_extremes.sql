WITH cells AS ${trader_values}, limits AS (
    SELECT column_name, unnest(['min', 'max']) AS extreme, unnest([min(x), max(x)]) AS x
    FROM cells
    GROUP BY column_name
)
SELECT column_name, extreme, trader_id, x AS extreme_value,
       trader_id = min(trader_id) OVER (PARTITION BY column_name, extreme) AS is_first
FROM cells JOIN limits USING (column_name, x)
