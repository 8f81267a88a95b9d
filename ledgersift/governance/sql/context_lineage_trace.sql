WITH behind AS (
    SELECT case_id, 'investigation_cases' AS source_table, case_id AS record_id FROM gold_dim_case
    UNION SELECT case_id, 'case_transactions', case_id || '|' || transaction_id FROM gold_fact_case_transaction
    UNION SELECT case_id, 'transactions', transaction_id FROM gold_fact_case_transaction
    UNION SELECT case_id, 'disputes', dispute_id FROM gold_fact_dispute
    UNION SELECT case_id, 'chargebacks', chargeback_id FROM gold_fact_chargeback
    UNION SELECT case_id, 'fraud_alerts', alert_id FROM gold_fact_fraud_alert
    UNION SELECT case_id, 'auth_attempts', attempt_id FROM gold_fact_authorization_attempt
    UNION SELECT case_id, 'investigation_notes', note_id FROM gold_fact_investigation_note
    UNION SELECT case_id, 'case_parties', min(case_id || '|' || party_type || '|' || party_id)
          FROM silver_case_parties GROUP BY case_id, party_type, role
), delivered AS (
    SELECT 'investigation_cases' AS source_table, * FROM raw_investigation_cases
    UNION ALL BY NAME SELECT 'case_transactions' AS source_table, * FROM raw_case_transactions
    UNION ALL BY NAME SELECT 'transactions' AS source_table, * FROM raw_transactions
    UNION ALL BY NAME SELECT 'disputes' AS source_table, * FROM raw_disputes
    UNION ALL BY NAME SELECT 'chargebacks' AS source_table, * FROM raw_chargebacks
    UNION ALL BY NAME SELECT 'fraud_alerts' AS source_table, * FROM raw_fraud_alerts
    UNION ALL BY NAME SELECT 'auth_attempts' AS source_table, * FROM raw_auth_attempts
    UNION ALL BY NAME SELECT 'investigation_notes' AS source_table, * FROM raw_investigation_notes
    UNION ALL BY NAME SELECT 'case_parties' AS source_table, * FROM raw_case_parties
)
SELECT behind.case_id, source_table, record_id AS source_record_id, batch_id, source_file, ingest_ts
FROM behind JOIN delivered USING (source_table, record_id)
WHERE is_candidate
