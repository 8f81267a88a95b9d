SELECT scheme, chargeback_stage, dispute_status, c.currency_code, count(*) AS chargeback_count,
       sum(c.amount)::DECIMAL(28, 2) AS chargeback_amount_total
FROM gold_fact_chargeback c LEFT JOIN gold_fact_dispute USING (case_id, dispute_id)
GROUP BY ALL
