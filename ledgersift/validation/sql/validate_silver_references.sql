WITH declared (feed, column_name, parent_feed) AS (
    VALUES ('transactions', 'account_id', 'accounts'),
           ('transactions', 'card_id', 'cards'),
           ('transactions', 'merchant_id', 'merchants'),
           ('transactions', 'channel', 'channels'),
           ('transactions', 'currency', 'currencies'),
           ('accounts', 'customer_id', 'customers'),
           ('accounts', 'currency', 'currencies'),
           ('cards', 'account_id', 'accounts'),
           ('merchants', 'mcc', 'merchant_categories'),
           ('merchants', 'country', 'countries'),
           ('auth_attempts', 'transaction_id', 'transactions'),
           ('disputes', 'transaction_id', 'transactions'),
           ('disputes', 'reason_code', 'dispute_reason_codes'),
           ('investigation_cases', 'status_code', 'case_status_types'),
           ('investigation_cases', 'fraud_type_code', 'fraud_types'),
           ('investigation_cases', 'owner_employee_id', 'employees'),
           ('case_transactions', 'case_id', 'investigation_cases'),
           ('case_transactions', 'transaction_id', 'transactions'),
           ('chargebacks', 'dispute_id', 'disputes'),
           ('fraud_alerts', 'transaction_id', 'transactions'),
           ('transaction_devices', 'transaction_id', 'transactions'),
           ('transaction_devices', 'geo_country', 'countries'),
           ('investigation_notes', 'case_id', 'investigation_cases'),
           ('investigation_notes', 'author_employee_id', 'employees'),
           ('case_parties', 'case_id', 'investigation_cases'),
           ('customer_contact_logs', 'customer_id', 'customers'),
           ('customer_contact_logs', 'employee_id', 'employees'),
           ('branches', 'detail', 'countries')
), records AS (
    SELECT feed, to_json(t) AS record FROM silver_lookups t WHERE feed = 'branches'
    UNION ALL SELECT 'transactions', to_json(t) FROM silver_transactions t
    UNION ALL SELECT 'accounts', to_json(t) FROM silver_accounts t
    UNION ALL SELECT 'cards', to_json(t) FROM silver_cards t
    UNION ALL SELECT 'merchants', to_json(t) FROM silver_merchants t
    UNION ALL SELECT 'auth_attempts', to_json(t) FROM silver_auth_attempts t
    UNION ALL SELECT 'disputes', to_json(t) FROM silver_disputes t
    UNION ALL SELECT 'investigation_cases', to_json(t) FROM silver_investigation_cases t
    UNION ALL SELECT 'case_transactions', to_json(t) FROM silver_case_transactions t
    UNION ALL SELECT 'chargebacks', to_json(t) FROM silver_chargebacks t
    UNION ALL SELECT 'fraud_alerts', to_json(t) FROM silver_fraud_alerts t
    UNION ALL SELECT 'transaction_devices', to_json(t) FROM silver_transaction_devices t
    UNION ALL SELECT 'investigation_notes', to_json(t) FROM silver_investigation_notes t
    UNION ALL SELECT 'case_parties', to_json(t) FROM silver_case_parties t
    UNION ALL SELECT 'customer_contact_logs', to_json(t) FROM silver_customer_contact_logs t
), referring AS (
    SELECT feed, column_name, parent_feed, record IS NOT NULL AS is_row, record ->> column_name AS named
    FROM declared LEFT JOIN records USING (feed)
)
SELECT r.feed, column_name, parent_feed, count(*) FILTER (is_row) AS checked_rows,
       count(*) FILTER (is_row AND id IS NULL AND NOT (column_name = 'geo_country' AND is_blank(named))) AS violations,
       violations = 0 AS passed
FROM referring r LEFT JOIN clean_keys k ON k.feed = parent_feed AND k.id = named
GROUP BY r.feed, column_name, parent_feed
