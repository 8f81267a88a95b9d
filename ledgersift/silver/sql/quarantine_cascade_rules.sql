SELECT source_table, record_id AS source_record_id, rule_id, count(*) AS failing_rows
FROM (
    SELECT 'cards' AS source_table, record_id, recency, 'DQ-CARD-ACCT-FK' AS rule_id
    FROM raw_cards ANTI JOIN silver_accounts USING (account_id)
    UNION ALL SELECT 'transactions', record_id, recency, 'DQ-TXN-CARD-FK'
    FROM raw_transactions ANTI JOIN silver_cards USING (card_id) WHERE NOT is_blank(card_id)
    UNION ALL SELECT 'transactions', record_id, recency, 'DQ-TXN-MERCH-FK'
    FROM raw_transactions ANTI JOIN silver_merchants USING (merchant_id) WHERE NOT is_blank(merchant_id)
    UNION ALL SELECT 'fraud_alerts', record_id, recency, 'DQ-ALT-TXN-FK'
    FROM raw_fraud_alerts ANTI JOIN silver_transactions USING (transaction_id)
    UNION ALL SELECT 'investigation_notes', record_id, recency, 'DQ-NOTE-CASE-FK'
    FROM raw_investigation_notes ANTI JOIN silver_investigation_cases USING (case_id)
    UNION ALL SELECT 'case_transactions', record_id, recency, 'DQ-CASETXN-CASE-FK'
    FROM raw_case_transactions ANTI JOIN silver_investigation_cases USING (case_id) WHERE case_id IS NOT NULL
    UNION ALL SELECT 'case_parties', record_id, recency, 'DQ-CASEPARTY-CASE-FK'
    FROM raw_case_parties ANTI JOIN silver_investigation_cases USING (case_id)
    UNION ALL SELECT 'investigation_notes', record_id, recency, 'DQ-NOTE-EMP-FK'
    FROM raw_investigation_notes n ANTI JOIN silver_employees e ON e.employee_id = n.author_employee_id
    UNION ALL SELECT 'customer_contact_logs', record_id, recency, 'DQ-CTL-EMP-FK'
    FROM raw_customer_contact_logs ANTI JOIN silver_employees USING (employee_id)
    UNION ALL SELECT 'customer_contact_logs', record_id, recency, 'DQ-CTL-CUST-FK'
    FROM raw_customer_contact_logs ANTI JOIN silver_customers USING (customer_id)
)
WHERE recency = 1
GROUP BY ALL
