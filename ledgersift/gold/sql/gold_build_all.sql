SELECT *, CASE WHEN model = 'investigation_context' THEN 'ai_allowed' ELSE 'internal_only' END AS usage_restrictions
FROM (
    SELECT model, count(*) AS row_count, count(*) FILTER (quality_status = 'partial') AS partial_rows
    FROM gold_small_dimensions GROUP BY ALL
    UNION ALL SELECT 'dim_merchant', count(*), count(*) FILTER (quality_status = 'partial') FROM gold_dim_merchant
    UNION ALL SELECT 'fact_consumer_transaction', count(*), count(*) FILTER (quality_status = 'partial')
              FROM gold_fact_consumer_transaction
    UNION ALL SELECT 'fact_consumer_dispute', count(*), count(*) FILTER (quality_status = 'partial')
              FROM gold_fact_consumer_dispute
    UNION ALL SELECT 'dim_case', count(*), 0 FROM gold_dim_case
    UNION ALL SELECT 'investigation_context', count(*), 0 FROM gold_dim_case
    UNION ALL SELECT 'dim_consumer_account', count(*), 0 FROM gold_dim_consumer_account
    UNION ALL SELECT 'dim_consumer_card', count(*), 0 FROM gold_dim_consumer_card
    UNION ALL SELECT 'fact_case_transaction', count(*), 0 FROM gold_fact_case_transaction
    UNION ALL SELECT 'fact_authorization_attempt', count(*), 0 FROM gold_fact_authorization_attempt
    UNION ALL SELECT 'fact_dispute', count(*), 0 FROM gold_fact_dispute
    UNION ALL SELECT 'fact_chargeback', count(*), 0 FROM gold_fact_chargeback
    UNION ALL SELECT 'fact_fraud_alert', count(*), 0 FROM gold_fact_fraud_alert
    UNION ALL SELECT 'fact_investigation_note', count(*), 0 FROM gold_fact_investigation_note
    UNION ALL SELECT 'fact_case_party_summary', count(*), 0 FROM gold_fact_case_party_summary
)
