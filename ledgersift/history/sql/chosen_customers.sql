SELECT *, read_timestamp(effective_at) AS effective, count(*) OVER (PARTITION BY batch_id, customer_id) AS copies
FROM raw_customers
WHERE NOT is_blank(customer_id)
QUALIFY row_number() OVER (
    PARTITION BY batch_id, customer_id
    ORDER BY read_timestamp(effective_at) DESC NULLS LAST, ingest_ts DESC, first_name DESC NULLS LAST,
             last_name DESC NULLS LAST, dob DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST,
             address DESC NULLS LAST, tax_id DESC NULLS LAST, created_at DESC NULLS LAST, effective_at DESC NULLS LAST
) = 1
