SELECT transaction_date_key, channel_code, currency_code, transaction_status, name AS channel_name,
       count(DISTINCT (case_id, transaction_id)) AS transaction_count,
       sum(amount)::DECIMAL(28, 2) AS transaction_amount_total,
       sum(amount)::DOUBLE / count(amount) AS transaction_amount_average
FROM gold_fact_case_transaction LEFT JOIN gold_small_dimensions ON model = 'dim_channel' AND member_key = channel_code
GROUP BY ALL
