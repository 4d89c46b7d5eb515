WITH samples AS (SELECT column_name AS sample_name, x, 10 AS bins FROM ${transaction_values})
SELECT * RENAME (sample_name AS column_name) FROM ${equal_width_histogram}
