SELECT note_id, case_id, author_employee_id, note_text, read_timestamp(n.created_at) AS created_at
FROM raw_investigation_notes n SEMI JOIN silver_investigation_cases USING (case_id)
WHERE is_candidate AND NOT has_personal_data(note_text) AND NOT unreadable_timestamp(n.created_at)
  AND author_employee_id IN (SELECT employee_id FROM silver_employees)
