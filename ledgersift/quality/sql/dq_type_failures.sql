SELECT source_table, record_id AS source_record_id, rule_id, min(raw_text) AS raw_value
FROM (
    SELECT 'customers' AS source_table, record_id, 'DQ-CUST-DOB-TYPE' AS rule_id, dob AS raw_text
    FROM raw_customers WHERE recency = 1 AND unreadable_date(dob)
    UNION ALL SELECT 'customers', record_id, 'DQ-CUST-CREATED-TYPE', created_at
    FROM raw_customers WHERE recency = 1 AND unreadable_timestamp(created_at)
    UNION ALL SELECT 'accounts', record_id, 'DQ-ACC-OPENDATE-TYPE', open_date
    FROM raw_accounts WHERE recency = 1 AND unreadable_date(open_date)
    UNION ALL SELECT 'merchants', record_id, 'DQ-MERCH-EFFECTIVE-TYPE', effective_at
    FROM raw_merchants WHERE recency = 1 AND unreadable_timestamp(effective_at)
    UNION ALL SELECT 'transactions', record_id, 'DQ-TXN-AMOUNT-TYPE', amount
    FROM raw_transactions WHERE recency = 1 AND unreadable_decimal12(amount)
    UNION ALL SELECT 'transactions', record_id, 'DQ-TXN-TS-TYPE', txn_ts
    FROM raw_transactions WHERE recency = 1 AND unreadable_timestamp(txn_ts)
    UNION ALL SELECT 'auth_attempts', record_id, 'DQ-AUTH-TS-TYPE', auth_ts
    FROM raw_auth_attempts WHERE recency = 1 AND unreadable_timestamp(auth_ts)
    UNION ALL SELECT 'disputes', record_id, 'DQ-DISP-AMOUNT-TYPE', amount
    FROM raw_disputes WHERE recency = 1 AND unreadable_decimal18(amount)
    UNION ALL SELECT 'disputes', record_id, 'DQ-DISP-RAISED-TYPE', raised_at
    FROM raw_disputes WHERE recency = 1 AND unreadable_timestamp(raised_at)
    UNION ALL SELECT 'chargebacks', record_id, 'DQ-CBK-AMOUNT-TYPE', amount
    FROM raw_chargebacks WHERE recency = 1 AND unreadable_number(amount)
    UNION ALL SELECT 'chargebacks', record_id, 'DQ-CBK-PROCESSED-TYPE', processed_at
    FROM raw_chargebacks WHERE recency = 1 AND unreadable_timestamp(processed_at)
    UNION ALL SELECT 'fraud_alerts', record_id, 'DQ-ALT-SCORE-TYPE', score
    FROM raw_fraud_alerts WHERE recency = 1 AND unreadable_number(score)
    UNION ALL SELECT 'fraud_alerts', record_id, 'DQ-ALT-TRIGGERED-TYPE', triggered_at
    FROM raw_fraud_alerts WHERE recency = 1 AND unreadable_timestamp(triggered_at)
    UNION ALL SELECT 'investigation_cases', record_id, 'DQ-CASE-OPENED-TYPE', opened_at
    FROM raw_investigation_cases WHERE recency = 1 AND unreadable_timestamp(opened_at)
    UNION ALL SELECT 'investigation_cases', record_id, 'DQ-CASE-CLOSED-TYPE', closed_at
    FROM raw_investigation_cases WHERE recency = 1 AND unreadable_timestamp(closed_at)
    UNION ALL SELECT 'investigation_cases', record_id, 'DQ-CASE-LEGALHOLD-TYPE', legal_hold
    FROM raw_investigation_cases WHERE recency = 1 AND unreadable_boolean(legal_hold)
    UNION ALL SELECT 'investigation_notes', record_id, 'DQ-NOTE-CREATED-TYPE', created_at
    FROM raw_investigation_notes WHERE recency = 1 AND unreadable_timestamp(created_at)
    UNION ALL SELECT 'case_transactions', record_id, 'DQ-CASETXN-LINKED-TYPE', linked_at
    FROM raw_case_transactions WHERE recency = 1 AND unreadable_timestamp(linked_at)
    UNION ALL SELECT 'customer_contact_logs', record_id, 'DQ-CTL-DNC-TYPE', do_not_contact
    FROM raw_customer_contact_logs WHERE recency = 1 AND unreadable_boolean(do_not_contact)
    UNION ALL SELECT 'customer_contact_logs', record_id, 'DQ-CTL-CONTACTED-TYPE', contacted_at
    FROM raw_customer_contact_logs WHERE recency = 1 AND unreadable_timestamp(contacted_at)
    UNION ALL SELECT 'currencies', record_id, 'DQ-CURR-DECIMALS-TYPE', detail
    FROM current_lookups WHERE feed = 'currencies' AND unreadable_int(detail)
    UNION ALL SELECT 'date_dim', record_id, 'DQ-DATE-ID-TYPE', code
    FROM current_lookups WHERE feed = 'date_dim' AND unreadable_compact_date(code)
    UNION ALL SELECT 'date_dim', record_id, 'DQ-DATE-YEAR-TYPE', year
    FROM current_lookups WHERE feed = 'date_dim' AND unreadable_int(year)
    UNION ALL SELECT 'date_dim', record_id, 'DQ-DATE-MONTH-TYPE', month
    FROM current_lookups WHERE feed = 'date_dim' AND unreadable_int(month)
    UNION ALL SELECT 'date_dim', record_id, 'DQ-DATE-QUARTER-TYPE', quarter
    FROM current_lookups WHERE feed = 'date_dim' AND unreadable_int(quarter)
    UNION ALL SELECT 'date_dim', record_id, 'DQ-DATE-WEEKEND-TYPE', is_weekend
    FROM current_lookups WHERE feed = 'date_dim' AND unreadable_boolean(is_weekend)
)
GROUP BY ALL
