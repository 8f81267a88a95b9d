WITH models (feed, model, unknown_key, unknown_name, flag) AS (
    VALUES ('date_dim', 'dim_date', '0', NULL, 'unknown_date'),
           ('channels', 'dim_channel', 'UNKNOWN', 'Unknown channel', 'unknown_channel'),
           ('dispute_reason_codes', 'dim_dispute_reason', 'UNKNOWN', 'Unknown dispute reason',
            'unknown_dispute_reason'),
           ('currencies', 'dim_currency', 'UNKNOWN', 'Unknown currency', 'unknown_currency')
)
SELECT model, CASE WHEN feed = 'date_dim' THEN date_key(date_id)::VARCHAR ELSE code END AS member_key,
       name, decimals, date_id, year, month, quarter, is_weekend,
       false AS is_unknown, 'pass' AS quality_status, []::VARCHAR[] AS warning_flags
FROM silver_lookups JOIN models USING (feed)
WHERE code <> 'UNKNOWN'
UNION ALL
SELECT model, unknown_key, unknown_name, NULL, NULL, NULL, NULL, NULL, NULL, true, 'partial', [flag] FROM models
