SELECT *, batch_number(file_name) AS batch_id FROM landing_files WHERE lower(right(file_name, 4)) = '.csv'
