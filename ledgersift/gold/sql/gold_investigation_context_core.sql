-- The documents as they are while no case needs a second page.
WITH chargeback_lists AS (
    SELECT case_id, dispute_id,
           list(struct_pack(chargeback_id, scheme, amount, chargeback_stage, processed_at)
                ORDER BY chargeback_id) AS items
    FROM gold_fact_chargeback
    GROUP BY ALL
), payments AS (
    SELECT t.*, merchant_name, category_name, category_group, d.name AS channel_name
    FROM gold_fact_case_transaction t
    LEFT JOIN gold_dim_merchant USING (merchant_id)
    LEFT JOIN gold_small_dimensions d ON model = 'dim_channel' AND member_key = channel_code
)
SELECT case_id, 'investigation_case' AS context_category,
       struct_pack(priority, status_code, status_description, fraud_type_code, fraud_type_severity,
                   opened_at, closed_at) AS case_detail,
       concat_ws(' ', 'Case', case_id, 'is', status_code, 'with priority', priority,
                 'and fraud type', fraud_type_code) AS case_summary,
       coalesce((SELECT list(struct_pack(transaction_id, amount, currency_code, txn_ts, transaction_status,
                                         merchant_name, category_name, category_group, channel_name)
                             ORDER BY transaction_id)
                 FROM payments WHERE case_id = c.case_id), []) AS transactions,
       coalesce((SELECT list(struct_pack(dispute_id, transaction_id, amount, currency_code, dispute_status,
                                         raised_at, chargebacks := coalesce(items, [])) ORDER BY dispute_id)
                 FROM gold_fact_dispute d LEFT JOIN chargeback_lists USING (case_id, dispute_id)
                 WHERE d.case_id = c.case_id), []) AS disputes,
       coalesce((SELECT list(struct_pack(alert_id, transaction_id, rule_name, score, disposition, triggered_at)
                             ORDER BY alert_id)
                 FROM gold_fact_fraud_alert WHERE case_id = c.case_id), []) AS fraud_alerts,
       coalesce((SELECT list(struct_pack(attempt_id, transaction_id, decision, decline_reason, auth_ts)
                             ORDER BY attempt_id)
                 FROM gold_fact_authorization_attempt WHERE case_id = c.case_id), []) AS authorization_attempts,
       coalesce((SELECT list(struct_pack(note_id, safe_note_text, created_at) ORDER BY note_id)
                 FROM gold_fact_investigation_note WHERE case_id = c.case_id), []) AS safe_notes,
       coalesce((SELECT list(struct_pack(party_type, role, party_count) ORDER BY party_type, role NULLS FIRST)
                 FROM gold_fact_case_party_summary WHERE case_id = c.case_id), []) AS party_summaries
FROM gold_dim_case c
