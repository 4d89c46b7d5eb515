WITH frauds AS (
    SELECT txn_id, list_value(*COLUMNS(* EXCLUDE (txn_id, is_fraud))) AS features
    FROM card_transactions
    WHERE is_fraud = 1
), pairs AS (
    SELECT a.txn_id, b.txn_id AS neighbor_id, list_distance(a.features, b.features) AS distance
    FROM frauds AS a JOIN frauds AS b ON a.txn_id <> b.txn_id
)
SELECT txn_id,
       (row_number() OVER (PARTITION BY txn_id ORDER BY distance, neighbor_id))::INT
           AS neighbor_rank,
       neighbor_id, distance
FROM pairs
QUALIFY neighbor_rank <= 5
