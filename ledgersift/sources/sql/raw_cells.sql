SELECT feed, batch_id, batch_id = max(batch_id) OVER (PARTITION BY feed) AS is_current,
       unnest(map_keys(source_values)) AS column_name, unnest(map_values(source_values)) AS cell
FROM raw_records
