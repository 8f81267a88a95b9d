SELECT employee_id, full_name, email, team, role
FROM raw_employees
WHERE recency = 1
QUALIFY is_candidate
    AND record_id = min(record_id) OVER (PARTITION BY email)
    AND record_id = min(record_id) OVER (PARTITION BY full_name)
