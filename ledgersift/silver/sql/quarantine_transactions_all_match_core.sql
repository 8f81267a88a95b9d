-- The findings without their JSON, whose choice of row is open.
SELECT DISTINCT record_id AS source_record_id, rule_id
FROM (
    SELECT record_id, unnest([
        CASE WHEN coalesce(read_decimal12(t.amount), 0) <= 0 THEN 'DQ-TXN-AMT-POS' END,
        CASE WHEN unreadable_decimal12(t.amount) THEN 'DQ-TXN-AMOUNT-TYPE' END,
        CASE WHEN (read_timestamp(txn_ts) <= TIMESTAMP '2026-07-06 23:59:59') IS NOT TRUE THEN 'DQ-TXN-TS-FUTURE' END,
        CASE WHEN unreadable_timestamp(txn_ts) THEN 'DQ-TXN-TS-TYPE' END,
        CASE WHEN is_blank(t.merchant_id) THEN 'DQ-TXN-MERCH-REQ' END,
        CASE WHEN count(*) OVER (PARTITION BY record_id) > 1 THEN 'DQ-TXN-ID-DUP' END,
        CASE WHEN a.account_id IS NULL THEN 'DQ-TXN-ACCT-FK' END,
        CASE WHEN NOT is_blank(t.card_id) AND c.card_id IS NULL THEN 'DQ-TXN-CARD-FK' END,
        CASE WHEN NOT is_blank(t.merchant_id) AND m.merchant_id IS NULL THEN 'DQ-TXN-MERCH-FK' END,
        CASE WHEN lower(trim(c.status, ' ')) = 'closed' THEN 'DQ-TXN-CARD-ACTIVE' END
    ]) AS rule_id
    FROM raw_transactions t
    LEFT JOIN silver_accounts a ON a.account_id = t.account_id
    LEFT JOIN silver_cards c ON c.card_id = t.card_id
    LEFT JOIN silver_merchants m ON m.merchant_id = t.merchant_id
    WHERE recency = 1
)
WHERE rule_id IS NOT NULL
