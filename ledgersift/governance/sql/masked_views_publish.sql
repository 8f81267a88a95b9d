WITH classified (feed, column_name, mask) AS (
    VALUES ('customers', 'first_name', 'name'), ('customers', 'last_name', 'name'), ('customers', 'email', 'email'),
           ('customers', 'phone', 'phone'), ('customers', 'address', 'redact'), ('customers', 'dob', 'hide'),
           ('customers', 'tax_id', 'hide'), ('employees', 'full_name', 'name'), ('employees', 'email', 'email'),
           ('cards', 'pan', 'payment'), ('transaction_devices', 'ip', 'payment'),
           ('transaction_devices', 'device_id', 'hide'), ('investigation_cases', 'legal_hold', 'hide'),
           ('investigation_notes', 'note_text', 'redact'), ('customer_contact_logs', 'note', 'redact')
), cells AS (
    SELECT feed, column_name, cell,
           CASE WHEN mask = 'name' THEN masked_name(cell)
                WHEN mask = 'email' THEN masked_email(cell)
                WHEN mask = 'phone' THEN masked_phone(cell)
                WHEN mask = 'redact' AND cell IS NOT NULL THEN '***REDACTED***' END AS masked_value
    FROM classified LEFT JOIN raw_cells USING (feed, column_name)
    WHERE mask <> 'payment'
    UNION ALL
    SELECT feed, column_name, raw_value, masked_value
    FROM classified LEFT JOIN payment_identifiers USING (feed)
    WHERE mask = 'payment'
)
SELECT role, feed, column_name, count(cell) AS filled_rows, count(*) FILTER (shown = cell) AS unchanged_rows,
       count(*) FILTER (has_personal_data(shown)) AS pattern_rows
FROM (
    SELECT *, unnest(['governance_admins', 'account_users']) AS role, unnest([cell, masked_value]) AS shown FROM cells
)
GROUP BY ALL
