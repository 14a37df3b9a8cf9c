SELECT window_start, window_end, count(*) AS total_txns, ${rounded_total} AS total_amount,
       count(*) FILTER (is_fraud = 1) AS fraud_count
FROM ${valid_events}
GROUP BY 1, 2
