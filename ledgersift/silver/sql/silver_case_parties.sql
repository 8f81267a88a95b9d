SELECT case_id, party_type, party_id, role
FROM raw_case_parties SEMI JOIN silver_investigation_cases USING (case_id)
WHERE is_candidate
  AND (party_type = 'third_party'
       OR party_type = 'customer' AND party_id IN (SELECT customer_id FROM silver_customers)
       OR party_type = 'merchant' AND party_id IN (SELECT merchant_id FROM silver_merchants))
