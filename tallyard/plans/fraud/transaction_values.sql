UNPIVOT (SELECT is_fraud AS class, COLUMNS(* EXCLUDE (txn_id))::DOUBLE FROM card_transactions)
ON COLUMNS(* EXCLUDE (class)) INTO NAME column_name VALUE x
