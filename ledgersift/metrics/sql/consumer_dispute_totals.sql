SELECT customer_id, currency_code, dispute_status, count(*) AS dispute_count,
       sum(amount)::DECIMAL(28, 2) AS total_disputed_amount
FROM gold_fact_consumer_dispute
GROUP BY ALL
