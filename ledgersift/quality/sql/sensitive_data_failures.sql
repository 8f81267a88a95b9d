-- One row per failing row and rule, in every batch.
SELECT 'investigation_notes' AS source_table, record_id, batch_id, recency, 'DQ-NOTE-PII-LEAK' AS rule_id
FROM raw_investigation_notes WHERE has_personal_data(note_text)
UNION ALL SELECT 'customer_contact_logs', record_id, batch_id, recency, 'DQ-CTL-NOTE-PII'
FROM raw_customer_contact_logs WHERE has_personal_data(note)
UNION ALL SELECT 'investigation_cases', record_id, batch_id, recency, 'DQ-CASE-LEGALHOLD'
FROM raw_investigation_cases WHERE legal_hold = 'true'
UNION ALL SELECT 'investigation_notes', record_id, batch_id, recency, 'DQ-NOTE-LEGALHOLD'
FROM raw_investigation_notes
SEMI JOIN (SELECT * FROM raw_investigation_cases WHERE legal_hold = 'true') USING (case_id, recency)
