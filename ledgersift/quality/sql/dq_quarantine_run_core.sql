-- The columns of a quarantine run that depend neither on wording nor on the clock.
SELECT DISTINCT printf('RUN-%02d-DQ', batch_id) AS run_id, source_table, record_id AS source_record_id,
       CASE WHEN source_table IN ('case_parties', 'case_transactions')
            THEN coalesce(array_to_string([part FOR part IN string_split(record_id, '|') IF part <> '<NULL>'], '|'), '')
            ELSE nullif(record_id, '<NULL>') END AS record_key,
       rule_id, 'quarantine' AS severity,
       CASE WHEN rule_id LIKE '%-LEGALHOLD' THEN 'allowed_with_warning' ELSE 'quarantined' END AS disposition
FROM raw_rule_failures
WHERE recency = 1
