SELECT dispute_id, customer_id, account_id, card_id, 'Dispute ••••' || right(dispute_id, 6) AS dispute_reference,
       transaction_reference, account_reference, card_reference, r.name AS reason_description, currency_code,
       raised_at, d.status AS dispute_status, d.amount,
       CASE WHEN r.name IS NULL THEN 'partial' ELSE 'pass' END AS quality_status,
       CASE WHEN r.name IS NULL THEN ['missing_dispute_reason'] ELSE [] END AS warning_flags
FROM silver_disputes d
JOIN gold_fact_consumer_transaction USING (transaction_id)
LEFT JOIN silver_lookups r ON r.feed = 'dispute_reason_codes' AND r.code = reason_code
