SELECT customer_id, first_name, last_name, dob, email, phone, address, tax_id,
       effective AS effective_at, copies - 1 AS superseded_rows
FROM chosen_customers
WHERE recency = 1
