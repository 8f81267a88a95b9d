SELECT feed, code AS id FROM silver_lookups
UNION ALL SELECT 'transactions', transaction_id FROM silver_transactions
UNION ALL SELECT 'customers', customer_id FROM silver_customers
UNION ALL SELECT 'accounts', account_id FROM silver_accounts
UNION ALL SELECT 'cards', card_id FROM silver_cards
UNION ALL SELECT 'merchants', merchant_id FROM silver_merchants
UNION ALL SELECT 'auth_attempts', attempt_id FROM silver_auth_attempts
UNION ALL SELECT 'disputes', dispute_id FROM silver_disputes
UNION ALL SELECT 'investigation_cases', case_id FROM silver_investigation_cases
UNION ALL SELECT 'case_transactions', case_id || '|' || transaction_id FROM silver_case_transactions
UNION ALL SELECT 'chargebacks', chargeback_id FROM silver_chargebacks
UNION ALL SELECT 'fraud_alerts', alert_id FROM silver_fraud_alerts
UNION ALL SELECT 'transaction_devices', device_id FROM silver_transaction_devices
UNION ALL SELECT 'investigation_notes', note_id FROM silver_investigation_notes
UNION ALL SELECT 'case_parties', case_id || '|' || party_type || '|' || party_id FROM silver_case_parties
UNION ALL SELECT 'customer_contact_logs', contact_id FROM silver_customer_contact_logs
UNION ALL SELECT 'employees', employee_id FROM silver_employees
