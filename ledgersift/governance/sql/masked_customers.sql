SELECT customer_id, batch_id, masked_name(c.first_name) AS first_name, masked_name(c.last_name) AS last_name,
       masked_email(c.email) AS email, masked_phone(c.phone) AS phone,
       CASE WHEN address IS NOT NULL THEN '***REDACTED***' END AS address,
       NULL::VARCHAR AS dob, NULL::VARCHAR AS tax_id
FROM customers c
