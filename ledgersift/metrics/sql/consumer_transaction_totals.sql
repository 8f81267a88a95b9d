SELECT customer_id, currency_code, merchant_category, count(*) AS transaction_count,
       sum(amount)::DECIMAL(28, 2) AS total_transaction_amount,
       sum(amount)::DOUBLE / count(amount) AS average_transaction_amount
FROM gold_fact_consumer_transaction
GROUP BY ALL
