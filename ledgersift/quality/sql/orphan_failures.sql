-- One row per failing row and rule. Each batch is judged against the equally recent one of the parent.
SELECT 'accounts' AS source_table, record_id, batch_id, recency, 'DQ-ACC-CUST-FK' AS rule_id
FROM raw_accounts ANTI JOIN raw_customers USING (customer_id, recency)
UNION ALL SELECT 'transactions', record_id, batch_id, recency, 'DQ-TXN-ACCT-FK'
FROM raw_transactions ANTI JOIN raw_accounts USING (account_id, recency)
UNION ALL SELECT 'chargebacks', record_id, batch_id, recency, 'DQ-CBK-DISP-FK'
FROM raw_chargebacks ANTI JOIN raw_disputes USING (dispute_id, recency)
UNION ALL SELECT 'auth_attempts', record_id, batch_id, recency, 'DQ-AUTH-TXN-FK'
FROM raw_auth_attempts ANTI JOIN raw_transactions USING (transaction_id, recency)
UNION ALL SELECT 'disputes', record_id, batch_id, recency, 'DQ-DISP-TXN-FK'
FROM raw_disputes ANTI JOIN raw_transactions USING (transaction_id, recency)
UNION ALL SELECT 'transaction_devices', record_id, batch_id, recency, 'DQ-DEV-TXN-FK'
FROM raw_transaction_devices ANTI JOIN raw_transactions USING (transaction_id, recency)
UNION ALL SELECT 'case_transactions', record_id, batch_id, recency, 'DQ-CASETXN-TXN-FK'
FROM raw_case_transactions ANTI JOIN raw_transactions USING (transaction_id, recency)
UNION ALL SELECT 'case_parties', record_id, batch_id, recency, 'DQ-CASEPARTY-RESOLVE'
FROM raw_case_parties p ANTI JOIN raw_customers c ON c.customer_id = p.party_id AND c.recency = p.recency
WHERE party_type = 'customer' AND party_id IS NOT NULL
UNION ALL SELECT 'case_parties', record_id, batch_id, recency, 'DQ-CASEPARTY-RESOLVE'
FROM raw_case_parties p ANTI JOIN raw_merchants m ON m.merchant_id = p.party_id AND m.recency = p.recency
WHERE party_type = 'merchant' AND party_id IS NOT NULL
