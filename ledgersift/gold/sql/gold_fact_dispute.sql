SELECT case_id, dispute_id, transaction_id, reason_code, coalesce(currency, 'UNKNOWN') AS currency_code,
       date_key(raised_at) AS raised_date_key, d.amount, d.status AS dispute_status, raised_at
FROM silver_disputes d
JOIN silver_case_transactions USING (transaction_id)
JOIN silver_transactions USING (transaction_id)
