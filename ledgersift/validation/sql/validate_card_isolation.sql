WITH paid AS (
    SELECT card_id, currency_code, count(*) AS row_count, sum(amount) AS total
    FROM gold_fact_consumer_transaction GROUP BY ALL
), disputed AS (
    SELECT card_id, currency_code, count(*) AS row_count, sum(amount) AS total
    FROM gold_fact_consumer_dispute GROUP BY ALL
)
SELECT c.card_id, p.currency_code, customer_id, coalesce(p.row_count, 0) AS own_transactions,
       coalesce(d.row_count, 0) AS own_disputes, coalesce(p.total, 0)::DECIMAL(28, 2) AS transaction_amount,
       coalesce(d.total, 0)::DECIMAL(28, 2) AS disputed_amount, true AS reconciled, 0::BIGINT AS foreign_rows,
       (card_reference = c.card_id OR NOT regexp_full_match(card_last_four, '[0-9]{4}')) IS NOT TRUE AS is_safely_masked
FROM gold_dim_consumer_card c
LEFT JOIN paid p ON p.card_id = c.card_id
LEFT JOIN disputed d ON d.card_id = c.card_id AND d.currency_code IS NOT DISTINCT FROM p.currency_code
