SELECT feed, check_name, CASE WHEN check_name = 'repeated_content' THEN 'warn' ELSE 'block' END AS severity,
       violations, violations = 0 AS passed
FROM (
    SELECT feed, 'not_empty' AS check_name, (count(batch_id) = 0)::BIGINT AS violations
    FROM declared_feeds LEFT JOIN raw_deliveries USING (feed) GROUP BY feed
    UNION ALL
    SELECT feed, 'lineage', count(batch_id) FILTER (batch_number(source_file) IS DISTINCT FROM batch_id)
    FROM declared_feeds LEFT JOIN raw_deliveries USING (feed) GROUP BY feed
    UNION ALL
    SELECT feed, 'repeated_content', count(source_values)
    FROM declared_feeds
    LEFT JOIN (SELECT feed, source_values FROM raw_records GROUP BY ALL HAVING count(*) > 1) USING (feed)
    WHERE feed IN ('transactions', 'customers', 'accounts', 'cards') GROUP BY feed
    UNION ALL
    SELECT 'cards', 'one_owner', count(*)
    FROM (SELECT card_id FROM raw_cards WHERE recency = 1 GROUP BY ALL HAVING count(DISTINCT account_id) > 1)
    UNION ALL
    SELECT 'transactions', 'card_owner', count(*)
    FROM raw_transactions t
    SEMI JOIN raw_cards c ON c.card_id = t.card_id AND c.recency = t.recency AND c.account_id <> t.account_id
    WHERE recency = 1
    UNION ALL
    SELECT 'transactions', 'unknown_card', count(*)
    FROM raw_transactions ANTI JOIN raw_cards USING (card_id, recency)
    WHERE recency = 1 AND (card_id = 'CARD-9999' AND account_id = 'ACC-9999') IS NOT TRUE
)
