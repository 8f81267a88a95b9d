SELECT run_id, source_table, disposition, count(*) AS finding_count,
       count(DISTINCT source_record_id) AS record_count, max(rules_failed) AS most_rules_failed
FROM (
    SELECT *, count(*) OVER (PARTITION BY source_table, disposition, source_record_id) AS rules_failed
    FROM dq_quarantine_run_core
)
GROUP BY ALL
