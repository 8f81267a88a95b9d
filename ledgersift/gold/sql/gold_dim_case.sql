SELECT case_id, priority, status_code, s.name AS status_description, fraud_type_code,
       f.detail AS fraud_type_severity, opened_at, closed_at,
       date_key(opened_at) AS opened_date_key, date_key(closed_at) AS closed_date_key
FROM silver_investigation_cases
LEFT JOIN silver_lookups s ON s.feed = 'case_status_types' AND s.code = status_code
LEFT JOIN silver_lookups f ON f.feed = 'fraud_types' AND f.code = fraud_type_code
