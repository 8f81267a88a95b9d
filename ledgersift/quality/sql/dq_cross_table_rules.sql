SELECT source_table, record_id AS source_record_id, rule_id, count(*) AS failing_rows
FROM cross_table_failures
WHERE recency = 1
GROUP BY ALL
