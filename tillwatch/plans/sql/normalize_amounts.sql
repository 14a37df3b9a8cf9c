SELECT transaction_id, amount,
       CASE WHEN cents < 1e-2 THEN 1e-2 WHEN cents > 5e4 THEN 5e4 ELSE cents END AS normalized_amount,
       cents NOT BETWEEN 1e-2 AND 5e4 AS clipped
FROM (SELECT *, round(CAST(${billionths} AS DECIMAL(38, 0)), -7) / 1e9 AS cents FROM txn_history)
