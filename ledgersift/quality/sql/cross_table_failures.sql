-- One row per failing row and rule. Each batch is judged against the equally recent one of the parent.
SELECT 'transactions' AS source_table, record_id, batch_id, recency, 'DQ-TXN-CARD-ACTIVE' AS rule_id
FROM raw_transactions
SEMI JOIN (SELECT * FROM raw_cards WHERE lower(trim(status, ' ')) = 'closed') USING (card_id, recency)
UNION ALL SELECT 'auth_attempts', record_id, batch_id, recency, 'DQ-AUTH-TS-ORDER'
FROM raw_auth_attempts
LEFT JOIN (
    SELECT transaction_id, recency, max(read_timestamp(txn_ts)) AS paid_at FROM raw_transactions GROUP BY ALL
) USING (transaction_id, recency)
WHERE read_timestamp(auth_ts) > coalesce(paid_at, TIMESTAMP '2026-07-06 00:00:00')
