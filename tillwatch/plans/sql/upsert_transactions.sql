SELECT * EXCLUDE (change_id, delivery_no), delivery_no
FROM ${all_changes} c
WHERE NOT EXISTS (
    SELECT 1 FROM txn_deliveries d
    WHERE d.transaction_id = c.transaction_id AND d.user_id IS NOT DISTINCT FROM c.user_id
      AND (d.delivery_no, d.change_id) > (c.delivery_no, c.change_id)
)
