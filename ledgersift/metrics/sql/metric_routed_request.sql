SELECT case_id, count(DISTINCT transaction_id) AS transaction_count,
       sum(amount)::DECIMAL(28, 2) AS transaction_amount_total,
       sum(amount)::DOUBLE / count(amount) AS transaction_amount_average
FROM gold_fact_case_transaction
WHERE currency_code = 'EUR' AND channel_code IN ('online', 'mobile')
  AND transaction_date_key BETWEEN 20260501 AND 20260630
GROUP BY ALL
