SELECT case_id, note_id, date_key(created_at) AS created_date_key, note_text AS safe_note_text, created_at
FROM silver_investigation_notes
