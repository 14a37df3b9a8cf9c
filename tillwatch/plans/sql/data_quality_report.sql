WITH counts AS (
    SELECT count(*) - count(COLUMNS('.*')) AS '\0/not_null',
           count(*) FILTER (amount NOT BETWEEN 1e-2 AND 5e4) AS "amount/in_range",
           count(*) FILTER (is_fraud NOT BETWEEN 0 AND 1) AS "is_fraud/in_range",
           count(*) FILTER (hour_of_day NOT BETWEEN 0 AND 23) AS "hour_of_day/in_range",
           count(*) FILTER (day_of_week NOT BETWEEN 0 AND 6) AS "day_of_week/in_range",
           count(*) FILTER (category NOT IN (
               'grocery', 'entertainment', 'travel', 'dining', 'utilities',
               'healthcare', 'retail', 'electronics', 'insurance', 'transfer'
           )) AS "category/in_set",
           count(*) FILTER (currency NOT IN ('USD', 'EUR', 'GBP', 'CAD', 'AUD')) AS "currency/in_set",
           count(*) FILTER (
               country NOT IN ('US', 'UK', 'CA', 'DE', 'FR', 'AU', 'JP', 'SG')
           ) AS "country/in_set",
           count(*) FILTER (
               NOT regexp_full_match(transaction_id, 'TXN[0-9]{10}')
           ) AS "transaction_id/well_formed",
           count("timestamp") - count(${instant}) AS "timestamp/well_formed",
           count(merchant_id) FILTER (
               merchant_id NOT IN (SELECT merchant_id FROM merchants)
           ) AS "merchant_id/listed",
           count(transaction_id) - count(DISTINCT transaction_id) AS "transaction_id/unique"
    FROM txn_history
)
SELECT split_part(rule, '/', 1) AS column_name, split_part(rule, '/', 2) AS check_name, failed_rows,
       (SELECT count(*) FROM txn_history) AS total_rows, failed_rows = 0 AS passed
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME rule VALUE failed_rows)
