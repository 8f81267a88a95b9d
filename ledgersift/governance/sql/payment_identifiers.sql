SELECT 'cards' AS feed, batch_id, card_id AS reference_id, pan AS raw_value,
       CASE WHEN pan IS NOT NULL THEN 'XXXX-XXXX-XXXX-' || coalesce(last_four_digits(pan), 'XXXX') END AS masked_value
FROM cards
UNION ALL
SELECT feed, batch_id, transaction_id, ip,
       CASE WHEN regexp_full_match(ip, '([0-9]{1,3}\.){3}[0-9]{1,3}') THEN regexp_replace(ip, '[0-9]+$', '0/24')
            ELSE 'NETWORK_REDACTED_' || left(sha256(ip), 12) END
FROM side_feeds
WHERE feed = 'transaction_devices'
