SELECT dispute_id, transaction_id, trim(reason_code, ' ') AS reason_code, read_decimal18(d.amount) AS amount,
       status, read_timestamp(d.raised_at) AS raised_at
FROM raw_disputes d SEMI JOIN silver_transactions USING (transaction_id)
WHERE is_candidate AND status IN ('open', 'in_review', 'resolved', 'rejected', 'withdrawn')
  AND NOT is_blank(d.reason_code) AND NOT unreadable_decimal18(d.amount) AND NOT unreadable_timestamp(d.raised_at)
