SELECT case_id, alert_id, transaction_id, date_key(triggered_at) AS triggered_date_key,
       rule_name, score, disposition, triggered_at
FROM silver_fraud_alerts JOIN silver_case_transactions USING (transaction_id)
