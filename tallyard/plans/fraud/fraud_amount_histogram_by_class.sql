WITH samples AS (SELECT is_fraud AS sample_name, amount AS x, 10 AS bins FROM card_transactions)
SELECT * RENAME (sample_name AS is_fraud) FROM ${equal_width_histogram}
