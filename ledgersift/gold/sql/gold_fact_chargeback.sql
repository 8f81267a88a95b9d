SELECT case_id, chargeback_id, transaction_id, dispute_id, currency_code,
       date_key(processed_at) AS processed_date_key, scheme,
       try_cast(c.amount::VARCHAR AS DECIMAL(18, 2)) AS amount, stage AS chargeback_stage, processed_at
FROM silver_chargebacks c JOIN gold_fact_dispute USING (dispute_id)
