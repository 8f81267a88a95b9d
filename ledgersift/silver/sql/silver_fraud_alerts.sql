SELECT alert_id, transaction_id, rule_name, read_number(a.score) AS score,
       read_timestamp(a.triggered_at) AS triggered_at, disposition
FROM raw_fraud_alerts a SEMI JOIN silver_transactions USING (transaction_id)
WHERE is_candidate AND NOT unreadable_timestamp(a.triggered_at)
  AND (is_blank(a.score) OR read_number(a.score) BETWEEN 0 AND 1)
