SELECT card_id, customer_id, account_id, account_reference, 'Card ••••' || right(pan, 4) AS card_reference,
       right(pan, 4) AS card_last_four, card_type, read_month(expiry) AS expiry_month, status AS card_status
FROM silver_cards JOIN gold_dim_consumer_account USING (account_id)
