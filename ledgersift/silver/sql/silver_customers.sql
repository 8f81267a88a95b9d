SELECT customer_id, trim(first_name, ' ') AS first_name, trim(last_name, ' ') AS last_name, born AS dob,
       CASE WHEN born IS NULL THEN 'Unknown'
            WHEN born > DATE '2008-07-06' THEN 'Under 18'
            WHEN born > DATE '2000-07-06' THEN '18-25'
            WHEN born > DATE '1990-07-06' THEN '26-35'
            WHEN born > DATE '1980-07-06' THEN '36-45'
            WHEN born > DATE '1970-07-06' THEN '46-55'
            WHEN born > DATE '1960-07-06' THEN '56-65'
            ELSE '66+' END AS age_band,
       email, phone, address, tax_id, created AS created_at
FROM (
    SELECT *, read_date(dob) AS born, read_timestamp(created_at) AS created
    FROM raw_customers
    WHERE recency = 1
    QUALIFY record_id = min(record_id) OVER (PARTITION BY first_name, last_name, dob, address, tax_id)
) c
WHERE is_candidate
  AND regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')
  AND NOT unreadable_date(c.dob) AND NOT unreadable_timestamp(c.created_at)
