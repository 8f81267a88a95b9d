SELECT batch_id, record_id AS source_record_id, rule_id FROM payment_value_failures WHERE source_table = 'transactions'
UNION
SELECT batch_id, record_id, rule_id FROM duplicate_failures WHERE source_table = 'transactions'
UNION
SELECT batch_id, record_id, 'DQ-TXN-ACCT-FK' FROM raw_transactions ANTI JOIN accounts USING (account_id, batch_id)
UNION
SELECT batch_id, record_id, 'DQ-TXN-CARD-ACTIVE'
FROM raw_transactions
SEMI JOIN (SELECT * FROM cards WHERE lower(trim(status, ' ')) = 'closed') USING (card_id, batch_id)
