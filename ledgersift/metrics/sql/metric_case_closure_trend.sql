SELECT year AS closed_year, month AS closed_month, priority, fraud_type_code, count(DISTINCT case_id) AS case_count
FROM gold_dim_case LEFT JOIN gold_small_dimensions ON model = 'dim_date' AND member_key = closed_date_key::VARCHAR
WHERE status_code = 'closed'
GROUP BY ALL
