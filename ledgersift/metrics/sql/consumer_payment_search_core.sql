SELECT customer_id, card_reference,
       (row_number() OVER (PARTITION BY customer_id, card_reference
                           ORDER BY transaction_at DESC, transaction_id DESC))::INTEGER AS row_no,
       transaction_reference, account_reference, merchant_name, merchant_category, merchant_country, channel,
       currency_code, transaction_at, transaction_status, amount, quality_status
FROM gold_fact_consumer_transaction SEMI JOIN gold_dim_consumer_card USING (customer_id, card_reference)
WHERE transaction_at::DATE BETWEEN DATE '2026-05-01' AND DATE '2026-06-15' AND transaction_status = 'settled'
QUALIFY row_no <= 100
