SELECT * FROM txn_history
