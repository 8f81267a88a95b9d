SELECT feed, batch_id, input_rows, coalesce(kept, 0) AS clean_rows, input_rows - coalesce(kept, 0) AS removed_rows
FROM (SELECT feed, batch_id, count(*) AS input_rows FROM raw_deliveries WHERE is_current GROUP BY ALL)
LEFT JOIN (SELECT feed, count(*) AS kept FROM clean_keys GROUP BY ALL) USING (feed)
