WITH stacked AS (
    SELECT is_fraud,
           unnest(['fraud_risk_score', 'spend_vs_avg', 'merchant_fraud_rate', 'time_risk_score']) AS feature,
           round(unnest([fraud_risk_score, spend_vs_avg, merchant_fraud_rate, time_risk_score]), 6) AS x
    FROM ${fraud_features}
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY feature ORDER BY x)
              + (count(*) OVER (PARTITION BY feature, x) - 1) / 2 AS midrank
    FROM stacked
    WHERE x IS NOT NULL AND is_fraud IS NOT NULL
)
SELECT feature, count(*) FILTER (is_fraud = 1) AS fraud_rows, count(*) FILTER (is_fraud = 0) AS clean_rows,
       (sum(midrank * is_fraud) - fraud_rows * (fraud_rows + 1) / 2)
       / nullif(fraud_rows * clean_rows, 0) AS auc
FROM unnest(['fraud_risk_score', 'spend_vs_avg', 'merchant_fraud_rate', 'time_risk_score']) AS f (feature)
LEFT JOIN ranked USING (feature)
GROUP BY feature
