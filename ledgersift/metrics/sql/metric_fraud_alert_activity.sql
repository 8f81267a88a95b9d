SELECT triggered_date_key, rule_name, disposition, count(*) AS fraud_alert_count,
       avg(score) AS fraud_alert_score_average
FROM gold_fact_fraud_alert
GROUP BY ALL
