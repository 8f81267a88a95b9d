SELECT feed, column_name, batch_id, count(*) AS row_count, count(*) FILTER (cell IS NULL) AS null_rows,
       null_rows / row_count AS null_rate,
       lag(null_rate) OVER (PARTITION BY feed, column_name ORDER BY batch_id) AS previous_null_rate,
       null_rate - previous_null_rate AS rate_change
FROM raw_cells
GROUP BY feed, column_name, batch_id
