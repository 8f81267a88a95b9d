SELECT source_table, record_id AS source_record_id, arg_min(rule_id, precedence) AS rule_id
FROM (
    SELECT 'customers' AS source_table, record_id, recency, 1 AS precedence, 'DQ-CUST-ID-DUP' AS rule_id
    FROM raw_customers QUALIFY count(*) OVER (PARTITION BY recency, record_id) > 1
    UNION ALL SELECT 'customers', record_id, recency, 2, 'DQ-CUST-EMAIL-FMT'
    FROM raw_customers
    WHERE email <> '' AND NOT regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z0-9.-]+')
    UNION ALL SELECT 'customers', record_id, recency, 3, 'DQ-CUST-NEAR-DUP'
    FROM raw_customers
    QUALIFY record_id > min(record_id) OVER (PARTITION BY recency, first_name, last_name, dob, address, tax_id)
    UNION ALL SELECT 'accounts', record_id, recency, 1, 'DQ-ACC-OPENDATE-FUTURE'
    FROM raw_accounts WHERE read_date(open_date) > DATE '2026-07-06'
    UNION ALL SELECT 'accounts', record_id, recency, 2, 'DQ-ACC-CUST-FK'
    FROM raw_accounts ANTI JOIN silver_customers USING (customer_id) WHERE customer_id IS NOT NULL
    UNION ALL SELECT 'cards', record_id, recency, 1, 'DQ-CARD-DUP'
    FROM raw_cards QUALIFY count(*) OVER (PARTITION BY recency, record_id) > 1
    UNION ALL SELECT 'cards', record_id, recency, 2, 'DQ-CARD-EXPIRED-ACTIVE'
    FROM raw_cards WHERE status = 'active' AND read_month(expiry) < DATE '2026-07-01'
    UNION ALL SELECT 'cards', record_id, recency, 3, 'DQ-CARD-ACCT-FK'
    FROM raw_cards ANTI JOIN silver_accounts USING (account_id)
    UNION ALL SELECT 'merchants', record_id, recency, 1, 'DQ-MERCH-RISK-CASING'
    FROM raw_merchants WHERE lower(trim(risk_rating, ' ')) NOT IN ('low', 'medium', 'high')
)
WHERE recency = 1
GROUP BY ALL
