SELECT batch_id, count(*) AS file_count, count(DISTINCT feed) AS feed_count,
       feed_count = (SELECT count(DISTINCT feed) FROM landing_files) AS is_complete
FROM landed_csv_files
WHERE batch_id IS NOT NULL
GROUP BY batch_id
