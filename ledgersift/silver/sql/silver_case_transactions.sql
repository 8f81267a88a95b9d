SELECT case_id, transaction_id, read_timestamp(l.linked_at) AS linked_at
FROM raw_case_transactions l
SEMI JOIN silver_investigation_cases USING (case_id)
SEMI JOIN silver_transactions USING (transaction_id)
WHERE is_candidate AND NOT unreadable_timestamp(l.linked_at)
