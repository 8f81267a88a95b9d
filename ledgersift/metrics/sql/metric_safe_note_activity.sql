SELECT created_date_key, priority AS case_priority, count(*) AS safe_note_count
FROM gold_fact_investigation_note LEFT JOIN gold_dim_case USING (case_id)
GROUP BY ALL
