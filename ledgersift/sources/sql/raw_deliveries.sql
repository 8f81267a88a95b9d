SELECT *, batch_id = max(batch_id) OVER (PARTITION BY feed) AS is_current
FROM (
    SELECT feed, batch_id, source_file FROM raw_records
    UNION ALL
    SELECT feed, batch_id, source_file FROM lookup_feeds JOIN declared_feeds USING (feed) WHERE is_code_list
)
