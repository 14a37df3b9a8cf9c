SELECT *, lag(transaction_id) OVER same_charge AS previous_id,
       (epoch_us(event_ts) - epoch_us(lag(event_ts) OVER same_charge)) / 1e6 AS gap_s
FROM (SELECT DISTINCT transaction_id, user_id, merchant_id, currency, amount, event_ts FROM ${timed_history})
WHERE amount > 0 AND transaction_id IS NOT NULL AND user_id IS NOT NULL AND merchant_id IS NOT NULL
  AND currency IS NOT NULL
WINDOW same_charge AS (
    PARTITION BY user_id, merchant_id, currency, amount ORDER BY event_ts, transaction_id
)
QUALIFY previous_id <> transaction_id AND gap_s <= 60
