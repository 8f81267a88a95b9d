-- One row per failing row and rule, in every batch.
SELECT 'customers' AS source_table, record_id, batch_id, recency, 'DQ-CUST-EMAIL-FMT' AS rule_id
FROM raw_customers
WHERE email IS NULL OR NOT regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')
UNION ALL SELECT 'accounts', record_id, batch_id, recency, 'DQ-ACC-OPENDATE-FUTURE'
FROM raw_accounts WHERE read_date(open_date) > DATE '2026-07-06'
UNION ALL SELECT 'cards', record_id, batch_id, recency, 'DQ-CARD-EXPIRED-ACTIVE'
FROM raw_cards WHERE status = 'active' AND read_month(expiry) < DATE '2026-07-06'
UNION ALL SELECT 'merchants', record_id, batch_id, recency, 'DQ-MERCH-RISK-CASING'
FROM raw_merchants WHERE risk_rating NOT IN ('low', 'medium', 'high')
UNION ALL SELECT 'investigation_cases', record_id, batch_id, recency, 'DQ-CASE-STATUS-ENUM'
FROM raw_investigation_cases WHERE status_code NOT IN ('open', 'in_progress', 'suspended', 'closed')
UNION ALL SELECT 'investigation_cases', record_id, batch_id, recency, 'DQ-CASE-STALE'
FROM (SELECT *, left(opened_at, 10) AS opened_on FROM raw_investigation_cases)
WHERE status_code = 'open' AND read_date(opened_on) < DATE '2026-01-07'
UNION ALL SELECT 'case_parties', record_id, batch_id, recency, 'DQ-CASEPARTY-TYPE-ENUM'
FROM raw_case_parties WHERE party_type NOT IN ('customer', 'merchant', 'third_party')
UNION ALL SELECT 'customer_contact_logs', record_id, batch_id, recency, 'DQ-CTL-DNC-VIOLATION'
FROM raw_customer_contact_logs WHERE direction = 'outbound' AND do_not_contact = 'true'
