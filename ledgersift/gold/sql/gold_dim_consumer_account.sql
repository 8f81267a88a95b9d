SELECT account_id, customer_id, 'Account ••••' || right(account_id, 4) AS account_reference, product_type,
       status AS account_status, upper(currency) AS currency_code, open_date
FROM silver_accounts
