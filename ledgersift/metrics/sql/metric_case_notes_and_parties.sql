SELECT priority, status_code, fraud_type_severity, count(DISTINCT case_id) AS investigation_context_count,
       sum((SELECT count(*) FROM gold_fact_investigation_note WHERE case_id = c.case_id))::BIGINT AS safe_note_count,
       sum((SELECT count(*) FROM silver_case_parties WHERE case_id = c.case_id))::BIGINT AS party_count
FROM gold_dim_case c
GROUP BY ALL
