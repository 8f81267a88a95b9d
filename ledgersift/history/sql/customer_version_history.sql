SELECT customer_id, (row_number() OVER in_order)::INTEGER AS version_no, address, email, phone,
       effective AS effective_at, batch_id AS valid_from_batch, lead(batch_id) OVER in_order AS valid_to_batch,
       lead(batch_id) OVER in_order IS NULL AS is_current
FROM (
    SELECT *, [first_name, last_name, dob, email, phone, address, tax_id, created_at, effective_at] AS content
    FROM chosen_customers
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY customer_id ORDER BY batch_id)
)
WINDOW in_order AS (PARTITION BY customer_id ORDER BY batch_id)
