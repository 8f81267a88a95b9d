-- Keys that didn't reach Silver, with the parents that they could blame, in order.
SELECT feed, id, CASE WHEN count(*) = 1 THEN any_value(parents) ELSE [] END AS parents
FROM (
    SELECT 'accounts' AS feed, account_id AS id, recency, [['customers', customer_id]] AS parents FROM raw_accounts
    UNION ALL SELECT 'customers', customer_id, recency, [] FROM raw_customers
    UNION ALL SELECT 'merchants', merchant_id, recency, [] FROM raw_merchants
    UNION ALL SELECT 'cards', card_id, recency, [['accounts', account_id]] FROM raw_cards
    UNION ALL SELECT 'transactions', transaction_id, recency,
                     [['accounts', account_id], ['cards', card_id], ['merchants', merchant_id]] FROM raw_transactions
    UNION ALL SELECT 'auth_attempts', attempt_id, recency, [['transactions', transaction_id]] FROM raw_auth_attempts
    UNION ALL SELECT 'disputes', dispute_id, recency, [['transactions', transaction_id]] FROM raw_disputes
    UNION ALL SELECT 'chargebacks', chargeback_id, recency, [['disputes', dispute_id]] FROM raw_chargebacks
)
ANTI JOIN clean_keys USING (feed, id)
WHERE recency = 1 AND NOT is_blank(id)
GROUP BY feed, id
