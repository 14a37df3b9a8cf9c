SELECT window_start,
       CAST(row_number() OVER (PARTITION BY window_start ORDER BY total_amount DESC, merchant_id) AS INT)
           AS place,
       merchant_id, txn_count, total_amount
FROM (
    SELECT window_start, merchant_id, count(*) AS txn_count, ${rounded_total} AS total_amount
    FROM ${valid_events}
    WHERE merchant_id IS NOT NULL AND window_end <= latest_arrival
    GROUP BY 1, 2
)
QUALIFY place <= 5
