SELECT customer_id, account_reference,
       (row_number() OVER (PARTITION BY customer_id, account_reference
                           ORDER BY expiry_month DESC NULLS LAST, card_id DESC))::INTEGER AS row_no,
       card_reference, card_last_four, card_type, expiry_month, card_status, 'pass' AS quality_status
FROM gold_dim_consumer_card SEMI JOIN gold_dim_consumer_account USING (customer_id, account_reference)
QUALIFY row_no <= 100
