SELECT decile, count(*) AS txn_count, count(*) FILTER (is_fraud = 1) AS fraud_count,
       min(score) AS min_score, max(score) AS max_score, avg(is_fraud) AS fraud_rate,
       fraud_rate / nullif(sum(fraud_count) OVER () / sum(txn_count) OVER (), 0) AS lift,
       sum(fraud_count) OVER (ORDER BY decile) / nullif(sum(fraud_count) OVER (), 0) AS caught_share
FROM (
    SELECT *, CAST(1 + 10 * (rank() OVER (ORDER BY score DESC) - 1) // count(*) OVER () AS INT) AS decile
    FROM ${labelled_scores}
)
GROUP BY decile
