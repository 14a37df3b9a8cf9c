WITH scores AS ${labelled_scores}
SELECT CAST(step AS INT) AS step, s.step / 10 AS threshold, count(score) AS alerts,
       count(*) FILTER (is_fraud = 1) AS caught,
       (SELECT count(*) FROM scores WHERE is_fraud = 1) - caught AS missed,
       caught / nullif(alerts, 0) AS alert_precision,
       caught / nullif((SELECT count(*) FROM scores WHERE is_fraud = 1), 0) AS alert_recall
FROM range(51) AS s (step) LEFT JOIN scores ON score >= s.step / 10
GROUP BY s.step
