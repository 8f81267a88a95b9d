SELECT printf('RUN-%02d-DQ', batch_id) AS run_id, source_table, rule_id, count(DISTINCT record_id) AS finding_count
FROM payment_value_failures
GROUP BY ALL
