SELECT case_id, transaction_id, merchant_id, coalesce(channel, 'UNKNOWN') AS channel_code,
       coalesce(currency, 'UNKNOWN') AS currency_code, date_key(txn_ts) AS transaction_date_key,
       amount::DECIMAL(18, 2) AS amount, txn_ts, status AS transaction_status
FROM silver_case_transactions JOIN silver_transactions USING (transaction_id)
