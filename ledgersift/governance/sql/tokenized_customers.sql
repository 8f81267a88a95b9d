SELECT customer_id, 'TOK_' || left(sha256(first_name || 'demo-salt'), 16) AS first_name,
       'TOK_' || left(sha256(last_name || 'demo-salt'), 16) AS last_name, age_band,
       masked_email(c.email) AS email, masked_phone(c.phone) AS phone,
       sha256(address || 'demo-salt') AS address, sha256(tax_id || 'demo-salt') AS tax_id
FROM silver_customers c
