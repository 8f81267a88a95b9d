SELECT authorization_date_key, priority AS case_priority, count(*) AS authorization_attempt_count,
       count(*) FILTER (decision = 'approved') / count(*) AS authorization_approval_rate,
       count(*) FILTER (decision = 'declined') / count(*) AS authorization_decline_rate
FROM gold_fact_authorization_attempt LEFT JOIN silver_investigation_cases USING (case_id)
GROUP BY ALL
