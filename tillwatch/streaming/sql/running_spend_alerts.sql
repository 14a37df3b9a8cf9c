SELECT seq, user_id, amount, prior_count, prior_total / prior_count / 1e9 AS prior_avg,
       amount / (prior_avg + 1e-3) AS spend_vs_avg
FROM (
    SELECT *, count(*) OVER earlier AS prior_count, sum(${billionths}) OVER earlier AS prior_total
    FROM ${valid_events}
    WHERE user_id IS NOT NULL
    WINDOW earlier AS (
        PARTITION BY user_id ORDER BY arrival_ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
WHERE prior_count >= 5 AND prior_total > 0
  AND ${billionths} * prior_count > 5 * (prior_total + 1000000 * prior_count)
