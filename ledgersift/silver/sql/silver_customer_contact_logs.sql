SELECT contact_id, customer_id, direction, contact_method, read_boolean(c.do_not_contact) AS do_not_contact,
       read_timestamp(c.contacted_at) AS contacted_at, employee_id, note
FROM raw_customer_contact_logs c
SEMI JOIN silver_customers USING (customer_id)
SEMI JOIN silver_employees USING (employee_id)
WHERE is_candidate AND (direction = 'outbound' AND c.do_not_contact = 'true') IS NOT TRUE
  AND has_personal_data(note) IS NOT TRUE
  AND NOT unreadable_boolean(c.do_not_contact) AND NOT unreadable_timestamp(c.contacted_at)
