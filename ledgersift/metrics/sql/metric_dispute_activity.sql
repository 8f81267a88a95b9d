SELECT raised_date_key, reason_code, dispute_status, currency_code, name AS reason_description,
       count(*) AS dispute_count, sum(amount)::DECIMAL(28, 2) AS dispute_amount_total
FROM gold_fact_dispute LEFT JOIN gold_small_dimensions ON model = 'dim_dispute_reason' AND member_key = reason_code
GROUP BY ALL
