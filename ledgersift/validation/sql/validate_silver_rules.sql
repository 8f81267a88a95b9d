SELECT *, violations = 0 AS passed
FROM (
    SELECT 'transaction_values' AS check_name, count(*) AS checked_rows,
           count(*) FILTER (amount <= 0 OR txn_ts > TIMESTAMP '2026-07-06 23:59:59') AS violations
    FROM silver_transactions
    UNION ALL SELECT 'closed_cards', count(*), count(*) FILTER (lower(trim(c.status, ' ')) = 'closed')
    FROM silver_transactions LEFT JOIN silver_cards c USING (card_id)
    UNION ALL SELECT 'future_accounts', count(*), count(*) FILTER (open_date > DATE '2026-07-06')
    FROM silver_accounts
    UNION ALL SELECT 'alert_scores', count(*), count(*) FILTER (score NOT BETWEEN 0 AND 1)
    FROM silver_fraud_alerts
    UNION ALL SELECT 'auth_order', count(*), count(*) FILTER (auth_ts > txn_ts)
    FROM silver_auth_attempts LEFT JOIN silver_transactions USING (transaction_id)
    UNION ALL SELECT 'dispute_values', count(*), count(*) FILTER (d.amount <= 0 OR raised_at < txn_ts)
    FROM silver_disputes d LEFT JOIN silver_transactions USING (transaction_id)
    UNION ALL SELECT 'case_status', count(*),
                     count(*) FILTER (status_code NOT IN ('open', 'in_progress', 'suspended', 'closed'))
    FROM silver_investigation_cases
    UNION ALL SELECT 'do_not_contact', count(*), count(*) FILTER (direction = 'outbound' AND do_not_contact)
    FROM silver_customer_contact_logs
    UNION ALL SELECT 'party_ids', count(*), count(*) FILTER (
        party_type = 'customer' AND party_id NOT IN (SELECT customer_id FROM silver_customers)
        OR party_type = 'merchant' AND party_id NOT IN (SELECT merchant_id FROM silver_merchants)
        OR party_type = 'third_party' AND NOT regexp_full_match(party_id, 'TP-[0-9]{4}'))
    FROM silver_case_parties
)
