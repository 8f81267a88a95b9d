SELECT unnest([
    'transactions', 'customers', 'accounts', 'cards', 'merchants', 'auth_attempts', 'disputes',
    'investigation_cases', 'case_transactions', 'chargebacks', 'fraud_alerts', 'transaction_devices',
    'investigation_notes', 'case_parties', 'customer_contact_logs', 'employees'
]) AS feed, false AS is_code_list
UNION ALL
SELECT unnest([
    'channels', 'dispute_reason_codes', 'case_status_types', 'merchant_categories', 'fraud_types',
    'countries', 'currencies', 'branches', 'date_dim'
]), true
