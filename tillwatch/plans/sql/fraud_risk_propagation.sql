WITH RECURSIVE sides AS (
    SELECT unnest(['user', 'merchant']) AS kind, unnest([user_id, merchant_id]) AS id,
           unnest(['merchant', 'user']) AS other_kind, unnest([merchant_id, user_id]) AS other_id, is_fraud
    FROM txn_history
    WHERE user_id IS NOT NULL AND merchant_id IS NOT NULL
), risks AS (
    SELECT 0 AS step, kind, id, coalesce(avg(is_fraud), 0) AS own, own AS risk FROM sides GROUP BY kind, id
    UNION ALL
    SELECT r.step + 1, s.kind, s.id, coalesce(avg(is_fraud), 0),
           15e-2 * coalesce(avg(is_fraud), 0) + 85e-2 * avg(r.risk)
    FROM sides s JOIN risks r ON r.kind = s.other_kind AND r.id = s.other_id
    WHERE r.step < 10
    GROUP BY r.step, s.kind, s.id
)
SELECT kind AS account_kind, id AS account_id, own AS own_fraud_rate, risk AS propagated_risk
FROM risks
WHERE step = 10
