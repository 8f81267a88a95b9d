-- The scored alerts and their labels, without the model's estimate.
SELECT alert_id, CASE disposition WHEN 'true_positive' THEN 1 WHEN 'false_positive' THEN 0 END AS label
FROM silver_fraud_alerts
WHERE triggered_at >= TIMESTAMP '2026-06-07 00:00:00'
