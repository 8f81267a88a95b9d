SELECT merchant_id, name, mcc, country, risk_rating, status, read_timestamp(m.effective_at) AS effective_at
FROM raw_merchants m
ANTI JOIN (
    SELECT merchant_id
    FROM raw_merchants
    WHERE recency = 1 AND (unreadable_timestamp(effective_at) OR risk_rating NOT IN ('low', 'medium', 'high'))
) USING (merchant_id)
WHERE recency = 1 AND NOT is_blank(merchant_id) AND risk_rating IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY merchant_id
    ORDER BY ingest_ts DESC, sha256(json_object(
        'merchant_id', merchant_id, 'name', name, 'mcc', mcc, 'country', country, 'risk_rating', risk_rating,
        'status', status, 'effective_at', m.effective_at, '_corrupt_record', NULL)::VARCHAR) DESC
) = 1
