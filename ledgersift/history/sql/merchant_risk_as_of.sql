SELECT transaction_id, t.merchant_id, lower(trim(v.risk_rating, ' ')) AS risk_then, began AS version_effective_at,
       m.risk_rating AS risk_now
FROM silver_transactions t
JOIN silver_merchants m ON m.merchant_id = t.merchant_id
ASOF LEFT JOIN (
    SELECT merchant_id, risk_rating, read_timestamp(effective_at) AS began
    FROM merchants
    WHERE began IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY merchant_id, began ORDER BY batch_id DESC, ingest_ts DESC, risk_rating DESC NULLS LAST
    ) = 1
) v ON v.merchant_id = t.merchant_id AND txn_ts >= began
