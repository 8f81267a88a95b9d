SELECT l.*, coalesce(code, '<NULL>') AS record_id
FROM lookup_feeds l JOIN declared_feeds USING (feed)
WHERE is_code_list
QUALIFY batch_id = max(batch_id) OVER (PARTITION BY feed)
