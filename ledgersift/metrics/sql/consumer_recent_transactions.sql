SELECT customer_id,
       (row_number() OVER (PARTITION BY customer_id ORDER BY transaction_at DESC, transaction_id DESC))::INTEGER
           AS row_no,
       transaction_reference, account_reference, card_reference, merchant_name, currency_code, amount,
       transaction_at, transaction_status, quality_status
FROM gold_fact_consumer_transaction
WHERE transaction_at >= TIMESTAMP '2026-06-06 00:00:00'
QUALIFY row_no <= 100
