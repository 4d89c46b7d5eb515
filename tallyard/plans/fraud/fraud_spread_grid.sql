WITH cells AS (
    SELECT *, min(x) OVER (PARTITION BY name) AS lo, max(x) OVER (PARTITION BY name) AS hi
    FROM (UNPIVOT card_transactions ON v1, v2, v3, v9, v10, v16, v17, v18 INTO NAME name VALUE x)
), bins AS (
    SELECT txn_id, is_fraud, name,
           if(lo = hi, 0, least(19, floor((x - lo) / (hi - lo) * 20)))::INT AS bin
    FROM cells
)
SELECT x.name AS x_column, y.name AS y_column, x.bin AS x_bin, y.bin AS y_bin,
       count(*) FILTER (x.is_fraud = 0) AS normal_count,
       count(*) FILTER (x.is_fraud = 1) AS fraud_count
FROM bins AS x JOIN bins AS y USING (txn_id)
WHERE x.name || ' ' || y.name IN ('v9 v10', 'v16 v17', 'v18 v17', 'v1 v3', 'v1 v2')
GROUP BY ALL
