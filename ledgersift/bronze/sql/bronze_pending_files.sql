SELECT file_name, feed, batch_id,
       row_number() OVER (PARTITION BY feed ORDER BY batch_id NULLS FIRST, file_name) AS load_order
FROM landed_csv_files f ANTI JOIN raw_deliveries d ON d.feed = f.feed AND d.source_file = f.file_name
