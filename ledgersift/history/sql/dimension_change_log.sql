WITH tracked AS (
    SELECT 'customers' AS feed, record_id, batch_id, recency, 'address' AS attribute, address AS content, effective_at
    FROM raw_customers WHERE has_own_key
    UNION ALL SELECT 'cards', record_id, batch_id, recency, 'status', status, effective_at
    FROM raw_cards WHERE has_own_key
    UNION ALL SELECT 'merchants', record_id, batch_id, recency, 'risk_rating', risk_rating, effective_at
    FROM raw_merchants WHERE has_own_key
)
SELECT feed AS source_table, record_id AS natural_key, n.batch_id, n.attribute AS changed_attribute,
       o.content AS old_value, n.content AS new_value,
       read_timestamp(o.effective_at) AS prior_effective_at, read_timestamp(n.effective_at) AS effective_at
FROM tracked o JOIN tracked n USING (feed, record_id)
WHERE o.recency = n.recency + 1 AND o.content IS DISTINCT FROM n.content
