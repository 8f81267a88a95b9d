-- One row per failing row and rule, in every batch.
SELECT 'customers' AS source_table, record_id, batch_id, recency, 'DQ-CUST-ID-DUP' AS rule_id
FROM raw_customers QUALIFY row_number() OVER (PARTITION BY batch_id, customer_id) > 1
UNION ALL SELECT 'customers', record_id, batch_id, recency, 'DQ-CUST-NEAR-DUP'
FROM raw_customers
QUALIFY row_number() OVER (PARTITION BY batch_id, first_name, last_name, dob, address, tax_id ORDER BY record_id) > 1
UNION ALL SELECT 'transactions', record_id, batch_id, recency, 'DQ-TXN-ID-DUP'
FROM raw_transactions QUALIFY row_number() OVER (PARTITION BY batch_id, transaction_id) > 1
UNION ALL SELECT 'cards', record_id, batch_id, recency, 'DQ-CARD-DUP'
FROM raw_cards QUALIFY row_number() OVER (PARTITION BY batch_id, card_id) > 1
UNION ALL SELECT 'employees', record_id, batch_id, recency, 'DQ-EMP-EMAIL-UNIQ'
FROM raw_employees QUALIFY row_number() OVER (PARTITION BY batch_id, email ORDER BY record_id) > 1
UNION ALL SELECT 'employees', record_id, batch_id, recency, 'DQ-EMP-NAME-NEAR-DUP'
FROM raw_employees QUALIFY row_number() OVER (PARTITION BY batch_id, full_name ORDER BY record_id) > 1
