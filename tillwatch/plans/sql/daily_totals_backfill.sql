SELECT CAST(${instant} AS DATE) AS txn_date, category, count(*) AS txn_count,
       ${rounded_total} AS total_amount, count(*) FILTER (is_fraud = 1) AS fraud_count
FROM ${upsert_transactions}
WHERE txn_date IS NOT NULL AND category IS NOT NULL AND amount IS NOT NULL
GROUP BY 1, 2
