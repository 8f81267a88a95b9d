SELECT chargeback_id, dispute_id, scheme, read_number(c.amount) AS amount, stage,
       read_timestamp(c.processed_at) AS processed_at
FROM raw_chargebacks c SEMI JOIN silver_disputes USING (dispute_id)
WHERE is_candidate AND NOT unreadable_number(c.amount) AND NOT unreadable_timestamp(c.processed_at)
