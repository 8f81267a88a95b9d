SELECT attempt_id, transaction_id, lower(trim(decision, ' ')) AS decision,
       nullif(trim(decline_reason, ' '), '') AS decline_reason, read_timestamp(a.auth_ts) AS auth_ts
FROM raw_auth_attempts a JOIN silver_transactions USING (transaction_id)
WHERE is_candidate AND read_timestamp(a.auth_ts) <= txn_ts
