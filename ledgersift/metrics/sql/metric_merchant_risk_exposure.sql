SELECT merchant_id, currency_code, category_name, category_group, country, risk_rating, merchant_status,
       count(DISTINCT (case_id, transaction_id)) AS transaction_count,
       sum(amount)::DECIMAL(28, 2) AS transaction_amount_total,
       sum(amount)::DOUBLE / count(amount) AS transaction_amount_average
FROM gold_fact_case_transaction LEFT JOIN gold_dim_merchant USING (merchant_id)
GROUP BY ALL
