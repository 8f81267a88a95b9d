SELECT source_table, record_id AS source_record_id, arg_min(rule_id, precedence) AS rule_id
FROM (
    SELECT source_table, record_id, recency, rule_id,
           CASE WHEN rule_id IN ('DQ-CTL-DNC-VIOLATION', 'DQ-CASEPARTY-TYPE-ENUM', 'DQ-EMP-EMAIL-UNIQ') THEN 1
                WHEN rule_id IN ('DQ-CTL-NOTE-PII', 'DQ-EMP-NAME-NEAR-DUP') THEN 2 END AS precedence
    FROM raw_rule_failures WHERE precedence IS NOT NULL
    UNION ALL SELECT 'customer_contact_logs', record_id, recency, 'DQ-CTL-CUST-FK', 3
    FROM raw_customer_contact_logs ANTI JOIN silver_customers USING (customer_id)
    UNION ALL SELECT 'customer_contact_logs', record_id, recency, 'DQ-CTL-EMP-FK', 4
    FROM raw_customer_contact_logs ANTI JOIN silver_employees USING (employee_id)
    UNION ALL SELECT 'case_parties', record_id, recency, 'DQ-CASEPARTY-RESOLVE', 2
    FROM raw_case_parties p ANTI JOIN silver_customers c ON c.customer_id = p.party_id WHERE party_type = 'customer'
    UNION ALL SELECT 'case_parties', record_id, recency, 'DQ-CASEPARTY-RESOLVE', 2
    FROM raw_case_parties p ANTI JOIN silver_merchants m ON m.merchant_id = p.party_id WHERE party_type = 'merchant'
    UNION ALL SELECT 'case_parties', record_id, recency, 'DQ-CASEPARTY-CASE-FK', 3
    FROM raw_case_parties ANTI JOIN silver_investigation_cases USING (case_id)
    UNION ALL SELECT 'case_transactions', record_id, recency, 'DQ-CASETXN-TXN-FK', 1
    FROM raw_case_transactions ANTI JOIN silver_transactions USING (transaction_id) WHERE transaction_id IS NOT NULL
    UNION ALL SELECT 'case_transactions', record_id, recency, 'DQ-CASETXN-CASE-FK', 2
    FROM raw_case_transactions ANTI JOIN silver_investigation_cases USING (case_id) WHERE case_id IS NOT NULL
)
WHERE recency = 1
GROUP BY ALL
