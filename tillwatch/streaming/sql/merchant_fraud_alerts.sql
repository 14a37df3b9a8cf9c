SELECT opens AS window_start, merchant_id, labelled_count, fraud_count,
       fraud_count / labelled_count AS window_fraud_rate,
       past_frauds / past_labelled AS merchant_fraud_rate,
       fraud_count >= 3
       AND coalesce(fraud_count * past_labelled >= 2 * past_frauds * labelled_count, true) AS alert
FROM (
    SELECT time_bucket(INTERVAL 5 MINUTE, arrival_ts) AS opens, merchant_id,
           count(is_fraud) AS labelled_count, count(*) FILTER (is_fraud = 1) AS fraud_count
    FROM ${valid_events}
    WHERE merchant_id IS NOT NULL AND opens + INTERVAL 5 MINUTE <= latest_arrival
    GROUP BY 1, 2
)
LEFT JOIN (
    SELECT merchant_id, sum(is_fraud) AS past_frauds, count(is_fraud) AS past_labelled
    FROM txn_history GROUP BY merchant_id
) USING (merchant_id)
WHERE fraud_count > 0
