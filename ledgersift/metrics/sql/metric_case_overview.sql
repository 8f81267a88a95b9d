SELECT priority, status_code, fraud_type_code, o.date_id AS opened_date, c.year AS closed_year,
       count(DISTINCT case_id) AS case_count
FROM gold_dim_case
LEFT JOIN gold_small_dimensions o ON o.model = 'dim_date' AND o.member_key = opened_date_key::VARCHAR
LEFT JOIN gold_small_dimensions c ON c.model = 'dim_date' AND c.member_key = closed_date_key::VARCHAR
GROUP BY ALL
