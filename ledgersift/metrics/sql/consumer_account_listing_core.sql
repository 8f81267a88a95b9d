SELECT customer_id,
       (row_number() OVER (PARTITION BY customer_id ORDER BY open_date DESC NULLS LAST, account_id DESC))::INTEGER
           AS row_no,
       account_reference, product_type, account_status, currency_code, open_date, 'pass' AS quality_status
FROM gold_dim_consumer_account
QUALIFY row_no <= 100
