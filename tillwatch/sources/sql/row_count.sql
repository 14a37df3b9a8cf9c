SELECT count(*) AS row_count FROM txn_history
