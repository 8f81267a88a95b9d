SELECT * FROM payment_value_failures
UNION ALL SELECT * FROM master_value_failures
UNION ALL SELECT * FROM duplicate_failures
UNION ALL SELECT * FROM orphan_failures
UNION ALL SELECT * FROM cross_table_failures
UNION ALL SELECT * FROM sensitive_data_failures
