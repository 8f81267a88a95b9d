SELECT merchant_id, m.name AS merchant_name, mcc, c.name AS category_name, c.detail AS category_group, country,
       risk_rating, status AS merchant_status, effective_at,
       false AS is_unknown, 'pass' AS quality_status, []::VARCHAR[] AS warning_flags
FROM silver_merchants m LEFT JOIN silver_lookups c ON c.feed = 'merchant_categories' AND c.code = mcc
WHERE merchant_id <> 'UNKNOWN'
UNION ALL
SELECT 'UNKNOWN', 'Unknown merchant', NULL, NULL, NULL, NULL, NULL, NULL, NULL, true, 'partial', ['unknown_merchant']
