SELECT window_start, total_txns,
       CAST(sum(total_txns) OVER (ORDER BY window_start) AS BIGINT) AS total_processed
FROM ${window_totals}
