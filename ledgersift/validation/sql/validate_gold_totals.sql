WITH payments AS (
    SELECT t.*, t.card_id IS NOT NULL AND c.card_id IS NULL AS is_excluded
    FROM silver_transactions t LEFT JOIN silver_cards c ON c.card_id = t.card_id AND c.account_id = t.account_id
), entries AS (
    SELECT 'fact_consumer_transaction' AS model, currency AS currency_code, amount, false AS is_gold, is_excluded
    FROM payments
    UNION ALL SELECT 'fact_consumer_dispute', currency, d.amount, false, is_excluded
    FROM silver_disputes d JOIN payments USING (transaction_id)
    UNION ALL SELECT 'fact_consumer_transaction', currency_code, amount, true, false FROM gold_fact_consumer_transaction
    UNION ALL SELECT 'fact_consumer_dispute', currency_code, amount, true, false FROM gold_fact_consumer_dispute
)
SELECT model, currency_code,
       count(*) FILTER (NOT is_gold) AS silver_rows,
       coalesce(sum(amount) FILTER (NOT is_gold), 0)::DECIMAL(28, 2) AS silver_amount,
       count(*) FILTER (is_gold) AS gold_rows,
       coalesce(sum(amount) FILTER (is_gold), 0)::DECIMAL(28, 2) AS gold_amount,
       count(*) FILTER (is_excluded) AS excluded_rows,
       coalesce(sum(amount) FILTER (is_excluded), 0)::DECIMAL(28, 2) AS excluded_amount,
       silver_rows = gold_rows + excluded_rows AND silver_amount = gold_amount + excluded_amount AS reconciled
FROM entries
GROUP BY model, currency_code
