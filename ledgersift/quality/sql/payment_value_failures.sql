-- One row per failing row and rule, in every batch.
SELECT 'transactions' AS source_table, record_id, batch_id, recency, 'DQ-TXN-AMT-POS' AS rule_id
FROM raw_transactions WHERE read_number(amount) <= 0
UNION ALL SELECT 'transactions', record_id, batch_id, recency, 'DQ-TXN-MERCH-REQ'
FROM raw_transactions WHERE merchant_id IS NULL OR merchant_id = ''
UNION ALL SELECT 'transactions', record_id, batch_id, recency, 'DQ-TXN-TS-FUTURE'
FROM raw_transactions WHERE read_timestamp(txn_ts) > TIMESTAMP '2026-07-06 23:59:59'
UNION ALL SELECT 'disputes', record_id, batch_id, recency, 'DQ-DISP-STATUS-ENUM'
FROM raw_disputes WHERE status NOT IN ('open', 'in_review', 'resolved', 'rejected', 'withdrawn')
UNION ALL SELECT 'disputes', record_id, batch_id, recency, 'DQ-DISP-REASON-REQ'
FROM raw_disputes WHERE reason_code IS NULL OR reason_code = ''
UNION ALL SELECT 'fraud_alerts', record_id, batch_id, recency, 'DQ-ALT-SCORE-RANGE'
FROM raw_fraud_alerts WHERE read_number(score) NOT BETWEEN 0 AND 1
UNION ALL SELECT 'transaction_devices', record_id, batch_id, recency, 'DQ-DEV-TYPE-REQ'
FROM raw_transaction_devices WHERE device_type IS NULL OR device_type = ''
