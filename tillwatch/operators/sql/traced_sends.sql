SELECT *, transaction_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM txn_events e WHERE e.run_id = s.run_id AND e.transaction_id = s.transaction_id
) AS is_lost
FROM ${utc_sends} s
