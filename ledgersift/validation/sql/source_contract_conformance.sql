-- As it is while every feed has rows.
WITH clean_records AS (
    SELECT 'customers' AS feed, to_json(t) AS record FROM silver_customers t
    UNION ALL SELECT 'employees', to_json(t) FROM silver_employees t
    UNION ALL SELECT 'accounts', to_json(t) FROM silver_accounts t
    UNION ALL SELECT 'cards', to_json(t) FROM silver_cards t
    UNION ALL SELECT 'merchants', to_json(t) FROM silver_merchants t
    UNION ALL SELECT 'transactions', to_json(t) FROM silver_transactions t
    UNION ALL SELECT 'auth_attempts', to_json(t) FROM silver_auth_attempts t
    UNION ALL SELECT 'transaction_devices', to_json(t) FROM silver_transaction_devices t
    UNION ALL SELECT 'disputes', to_json(t) FROM silver_disputes t
    UNION ALL SELECT 'chargebacks', to_json(t) FROM silver_chargebacks t
    UNION ALL SELECT 'fraud_alerts', to_json(t) FROM silver_fraud_alerts t
    UNION ALL SELECT 'investigation_cases', to_json(t) FROM silver_investigation_cases t
    UNION ALL SELECT 'investigation_notes', to_json(t) FROM silver_investigation_notes t
    UNION ALL SELECT 'case_transactions', to_json(t) FROM silver_case_transactions t
    UNION ALL SELECT 'case_parties', to_json(t) FROM silver_case_parties t
    UNION ALL SELECT 'customer_contact_logs', to_json(t) FROM silver_customer_contact_logs t
), source_columns AS (
    SELECT DISTINCT feed, column_name FROM raw_cells
), cells AS (
    SELECT 'bronze' AS layer, feed, column_name, true AS is_row, cell FROM raw_cells WHERE is_current
    UNION ALL
    SELECT 'silver', feed, column_name, record IS NOT NULL, record ->> column_name
    FROM source_columns LEFT JOIN clean_records USING (feed)
    WHERE NOT (column_name = 'effective_at' AND feed IN ('customers', 'cards'))
), lists (feed, column_name, accepted) AS (
    VALUES
        ('transactions', 'status', ['authorized', 'settled', 'declined', 'reversed', 'refunded']),
        ('accounts', 'status', ['active', 'dormant', 'closed', 'frozen']),
        ('accounts', 'product_type', ['Everyday', 'Savings', 'Credit', 'Debit']),
        ('cards', 'status', ['active', 'blocked', 'expired', 'closed']),
        ('cards', 'card_type', ['debit', 'credit']),
        ('merchants', 'status', ['active', 'suspended', 'closed']),
        ('merchants', 'risk_rating', ['low', 'medium', 'high']),
        ('auth_attempts', 'decision', ['approved', 'declined']),
        ('disputes', 'status', ['open', 'in_review', 'resolved', 'rejected', 'withdrawn']),
        ('fraud_alerts', 'disposition', ['open', 'escalated_to_case', 'dismissed', 'true_positive', 'false_positive']),
        ('investigation_cases', 'priority', ['low', 'medium', 'high', 'critical']),
        ('case_parties', 'party_type', ['customer', 'merchant', 'third_party']),
        ('case_parties', 'role', ['subject', 'reporter', 'witness', 'merchant']),
        ('customer_contact_logs', 'direction', ['inbound', 'outbound']),
        ('customer_contact_logs', 'contact_method', ['phone', 'email', 'sms', 'post'])
)
SELECT layer, feed, column_name, count(*) FILTER (is_row) AS row_count,
       NOT (column_name IN ('decline_reason', 'closed_at')
            OR feed = 'customers' AND column_name IN ('email', 'phone', 'address', 'tax_id')) AS is_required,
       count(*) FILTER (is_row AND is_blank(cell)) AS missing_rows,
       CASE WHEN accepted IS NOT NULL THEN count(*) FILTER (NOT is_blank(cell) AND NOT list_contains(accepted, cell))
           END AS unaccepted_rows,
       NOT (is_required AND missing_rows > 0) AND coalesce(unaccepted_rows, 0) = 0 AS conforms
FROM cells LEFT JOIN lists USING (feed, column_name)
GROUP BY layer, feed, column_name, accepted
