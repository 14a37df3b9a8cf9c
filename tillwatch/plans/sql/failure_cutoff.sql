SELECT seq, run_id, transaction_id, category, amount,
       min(seq) FILTER (recent_failures = 3) OVER (PARTITION BY run_id) AS stop_seq
FROM (
    SELECT *, sum(CAST(NOT good AS INT)) OVER (PARTITION BY run_id ORDER BY seq ROWS 2 PRECEDING)
              AS recent_failures
    FROM ${marked_events}
)
QUALIFY good AND (stop_seq IS NULL OR seq < stop_seq)
