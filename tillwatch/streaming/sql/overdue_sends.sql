SELECT send_id, run_id, sent_at, transaction_id
FROM ${utc_sends} s
WHERE transaction_id IS NOT NULL
  AND sent_at + INTERVAL 10 SECOND < (SELECT max(arrival_ts) FROM ${marked_events})
  AND NOT EXISTS (
      SELECT 1 FROM ${marked_events} e
      WHERE e.run_id = s.run_id AND e.transaction_id = s.transaction_id
        AND arrival_ts BETWEEN sent_at AND sent_at + INTERVAL 10 SECOND
  )
