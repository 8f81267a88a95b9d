SELECT case_id, priority, status_code, fraud_type_code, owner_employee_id,
       read_timestamp(c.opened_at) AS opened_at, read_timestamp(c.closed_at) AS closed_at, false AS legal_hold
FROM raw_investigation_cases c
WHERE is_candidate AND NOT read_boolean(c.legal_hold)
  AND NOT unreadable_timestamp(c.opened_at) AND NOT unreadable_timestamp(c.closed_at)
  AND (status_code IN ('in_progress', 'suspended', 'closed')
       OR status_code = 'open' AND read_timestamp(c.opened_at) >= TIMESTAMP '2026-01-07 00:00:00')
