WITH ranked AS (
    SELECT column_name, class,
           rank() OVER (PARTITION BY column_name ORDER BY x)
               + (count(*) OVER (PARTITION BY column_name, x) - 1) / 2 AS mean_rank
    FROM ${transaction_values}
    WHERE column_name <> 'is_fraud'
), sums AS (
    SELECT column_name, sum(mean_rank * class) AS rank_sum,
           sum(class) AS frauds, sum(1 - class) AS normals
    FROM ranked
    GROUP BY column_name
)
SELECT column_name,
       (rank_sum - frauds * (frauds + 1) / 2) / nullif(frauds * normals, 0) AS auc,
       greatest(auc, 1 - auc) AS separation
FROM sums
