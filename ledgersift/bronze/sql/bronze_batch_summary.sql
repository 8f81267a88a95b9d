SELECT feed, batch_id, printf('RUN-%02d', batch_id) AS run_id, count(DISTINCT source_file) AS file_count,
       count(*) AS row_count, count(*) - lag(count(*)) OVER (PARTITION BY feed ORDER BY batch_id) AS row_change
FROM raw_deliveries
GROUP BY feed, batch_id
