SELECT case_id, attempt_id, transaction_id, date_key(auth_ts) AS authorization_date_key,
       decision, decline_reason, auth_ts
FROM silver_auth_attempts JOIN silver_case_transactions USING (transaction_id)
