SELECT party_type, role, status_code AS case_status_code, count(*) AS party_count
FROM silver_case_parties LEFT JOIN gold_dim_case USING (case_id)
GROUP BY ALL
