SELECT transaction_id, account_id, card_id, merchant_id, channel, amount, currency, txn_ts, status
FROM raw_transactions
ANTI JOIN (SELECT * FROM raw_rule_failures WHERE source_table = 'transactions') USING (record_id, recency)
WHERE recency = 1
