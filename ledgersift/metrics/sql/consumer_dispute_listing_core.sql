SELECT customer_id,
       (row_number() OVER (PARTITION BY customer_id ORDER BY raised_at DESC NULLS LAST, dispute_id DESC))::INTEGER
           AS row_no,
       dispute_reference, transaction_reference, account_reference, card_reference, reason_description,
       currency_code, raised_at, dispute_status, amount, quality_status
FROM gold_fact_consumer_dispute
QUALIFY row_no <= 100
