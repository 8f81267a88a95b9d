SELECT case_id, party_type, role, count(*) AS party_count FROM silver_case_parties GROUP BY ALL
