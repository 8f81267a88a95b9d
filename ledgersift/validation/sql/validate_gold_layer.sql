WITH declared (model, column_names) AS (
    VALUES
        ('dim_case', ['opened_date_key', 'closed_date_key']),
        ('fact_case_transaction', ['case_id', 'merchant_id', 'channel_code', 'currency_code', 'transaction_date_key']),
        ('fact_authorization_attempt', ['case_id', 'authorization_date_key']),
        ('fact_dispute', ['case_id', 'reason_code', 'currency_code', 'raised_date_key']),
        ('fact_chargeback', ['case_id', 'currency_code', 'processed_date_key']),
        ('fact_fraud_alert', ['case_id', 'triggered_date_key']),
        ('fact_investigation_note', ['case_id', 'created_date_key']),
        ('fact_case_party_summary', ['case_id'])
), records AS (
    SELECT 'dim_case' AS model, to_json(t) AS record FROM gold_dim_case t
    UNION ALL SELECT 'fact_case_transaction', to_json(t) FROM gold_fact_case_transaction t
    UNION ALL SELECT 'fact_authorization_attempt', to_json(t) FROM gold_fact_authorization_attempt t
    UNION ALL SELECT 'fact_dispute', to_json(t) FROM gold_fact_dispute t
    UNION ALL SELECT 'fact_chargeback', to_json(t) FROM gold_fact_chargeback t
    UNION ALL SELECT 'fact_fraud_alert', to_json(t) FROM gold_fact_fraud_alert t
    UNION ALL SELECT 'fact_investigation_note', to_json(t) FROM gold_fact_investigation_note t
    UNION ALL SELECT 'fact_case_party_summary', to_json(t) FROM gold_fact_case_party_summary t
), members AS (
    SELECT model AS dimension, member_key FROM gold_small_dimensions
    UNION ALL SELECT 'dim_case', case_id FROM gold_dim_case
    UNION ALL SELECT 'dim_merchant', merchant_id FROM gold_dim_merchant
), referring AS (
    SELECT model, column_name, record IS NOT NULL AS is_row, record ->> column_name AS named,
           CASE column_name WHEN 'case_id' THEN 'dim_case' WHEN 'merchant_id' THEN 'dim_merchant'
                WHEN 'channel_code' THEN 'dim_channel' WHEN 'reason_code' THEN 'dim_dispute_reason'
                WHEN 'currency_code' THEN 'dim_currency' ELSE 'dim_date' END AS dimension
    FROM (SELECT model, unnest(column_names) AS column_name FROM declared) LEFT JOIN records USING (model)
)
SELECT model, column_name, r.dimension, count(*) FILTER (is_row) AS checked_rows,
       count(*) FILTER (is_row AND member_key IS NULL) AS unresolved_rows, unresolved_rows = 0 AS passed
FROM referring r LEFT JOIN members m ON m.dimension = r.dimension AND member_key = named
GROUP BY model, column_name, r.dimension
