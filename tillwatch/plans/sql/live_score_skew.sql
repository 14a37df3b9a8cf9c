WITH payments AS (
    FROM ${valid_events} UNION ALL BY NAME FROM txn_history
), scores AS (
    SELECT category, live.fraud_risk_score AS live_score, batch.fraud_risk_score AS batch_score,
           abs(live_score - batch_score) AS gap
    FROM ${score_event_stream} live JOIN ${features_of_payments} batch USING (seq)
)
SELECT category, count(*) AS event_count, count(gap) AS compared_count,
       count(batch_score) FILTER (live_score IS NULL) AS batch_only_count,
       avg(live_score) FILTER (gap IS NOT NULL) AS avg_live_score,
       avg(batch_score) FILTER (gap IS NOT NULL) AS avg_batch_score,
       avg(gap) AS avg_gap, max(gap) AS max_gap
FROM scores
GROUP BY ROLLUP (category)
