SELECT rule_id, (row_number() OVER (PARTITION BY rule_id ORDER BY source_record_id))::INTEGER AS sample_no,
       source_table, source_record_id, raw_value, count(*) OVER (PARTITION BY rule_id) AS failed_records
FROM dq_type_failures
QUALIFY sample_no <= 100
