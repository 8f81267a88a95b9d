SELECT account_id, customer_id, product_type, read_date(a.open_date) AS open_date, status, currency
FROM raw_accounts a SEMI JOIN silver_customers USING (customer_id)
WHERE is_candidate AND NOT unreadable_date(a.open_date) AND (read_date(a.open_date) > DATE '2026-07-06') IS NOT TRUE
