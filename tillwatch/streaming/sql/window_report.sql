SELECT strftime(window_start, '%Y-%m-%dT%H:%M:%S') AS window_start,
       strftime(window_end, '%Y-%m-%dT%H:%M:%S') AS window_end,
       CAST(10 AS BIGINT) AS window_size_s, category, txn_count AS category_count,
       c.total_amount AS category_total, avg_amount AS category_avg, max_amount AS category_max,
       total_txns, w.total_amount, fraud_count
FROM ${closed_windows} w JOIN ${window_category_stats} c USING (window_start, window_end)
