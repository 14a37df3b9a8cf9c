WITH both_tables AS (
    SELECT false AS live, amount, category, currency, country FROM txn_history
    UNION ALL
    SELECT true, amount, category, currency, country FROM txn_events
), counts AS (
    SELECT feature, feature_value, count(*) FILTER (NOT live) AS history_rows,
           count(*) FILTER (live) AS event_rows
    FROM (
        SELECT live, unnest(['amount_bin', 'category', 'currency', 'country']) AS feature,
               unnest([${size_class}, category, currency, country]) AS feature_value
        FROM both_tables
    )
    GROUP BY ALL
), shares AS (
    SELECT *, count(*) OVER (PARTITION BY feature) AS k,
           (history_rows + 5e-1) / ((SELECT count(*) FROM txn_history) + 5e-1 * k) AS h,
           (event_rows + 5e-1) / ((SELECT count(*) FROM txn_events) + 5e-1 * k) AS e
    FROM counts
)
SELECT feature, feature_value, history_rows, event_rows, (e - h) * ln(e / h) AS psi_term,
       sum((e - h) * ln(e / h)) OVER (PARTITION BY feature) AS feature_psi
FROM shares
