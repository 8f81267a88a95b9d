SELECT transaction_id, a.customer_id, t.account_id, t.card_id,
       'Transaction ••••' || right(transaction_id, 6) AS transaction_reference, a.account_reference, card_reference,
       m.name AS merchant_name, k.name AS merchant_category, m.country AS merchant_country, channel,
       currency AS currency_code, txn_ts AS transaction_at, t.status AS transaction_status,
       amount::DECIMAL(18, 2) AS amount,
       CASE WHEN k.name IS NULL THEN 'partial' ELSE 'pass' END AS quality_status,
       CASE WHEN k.name IS NULL THEN ['missing_merchant_category'] ELSE [] END AS warning_flags
FROM silver_transactions t
JOIN gold_dim_consumer_account a ON a.account_id = t.account_id
JOIN silver_merchants m USING (merchant_id)
LEFT JOIN gold_dim_consumer_card c ON c.card_id = t.card_id AND c.account_id = t.account_id
LEFT JOIN silver_lookups k ON k.feed = 'merchant_categories' AND k.code = m.mcc
WHERE t.card_id IS NULL OR c.card_id IS NOT NULL
