WITH shown AS (
    SELECT customer_id, account_id, count(*) FILTER (kind = 'card') AS card_rows,
           count(*) FILTER (kind = 'payment') AS payment_rows, count(*) FILTER (kind = 'dispute') AS dispute_rows
    FROM (
        SELECT customer_id, account_id, 'card' AS kind FROM gold_dim_consumer_card
        UNION ALL SELECT customer_id, account_id, 'payment' FROM gold_fact_consumer_transaction
        UNION ALL SELECT customer_id, account_id, 'dispute' FROM gold_fact_consumer_dispute
    )
    GROUP BY ALL
), scopes AS (
    SELECT account_id, customer_id,
           CASE WHEN customer_id > smallest THEN smallest
                ELSE min(nullif(customer_id, smallest)) OVER () END AS other_customer_id
    FROM (SELECT *, min(customer_id) OVER () AS smallest FROM gold_dim_consumer_account)
)
SELECT s.account_id, s.customer_id, coalesce(own.card_rows, 0) AS own_cards,
       coalesce(own.payment_rows, 0) AS own_transactions, coalesce(own.dispute_rows, 0) AS own_disputes,
       other_customer_id, coalesce(other.card_rows + other.payment_rows + other.dispute_rows, 0) AS foreign_rows
FROM scopes s
LEFT JOIN shown own ON own.account_id = s.account_id AND own.customer_id = s.customer_id
LEFT JOIN shown other ON other.account_id = s.account_id AND other.customer_id = s.other_customer_id
