WITH statuses AS (
    SELECT feed, record_id, batch_id, recency, lower(trim(status, ' ')) AS status, is_held
    FROM (
        SELECT 'transactions' AS feed, record_id, batch_id, recency, has_own_key, status, false AS is_held
        FROM raw_transactions
        UNION ALL SELECT 'accounts', record_id, batch_id, recency, has_own_key, status, false FROM raw_accounts
        UNION ALL SELECT 'cards', record_id, batch_id, recency, has_own_key, status, false FROM raw_cards
        UNION ALL SELECT 'merchants', record_id, batch_id, recency, has_own_key, status, false FROM raw_merchants
        UNION ALL SELECT 'disputes', record_id, batch_id, recency, has_own_key, status, false FROM raw_disputes
        UNION ALL SELECT 'chargebacks', record_id, batch_id, recency, has_own_key, stage, false FROM raw_chargebacks
        UNION ALL SELECT 'fraud_alerts', record_id, batch_id, recency, has_own_key, disposition, false
        FROM raw_fraud_alerts
        UNION ALL SELECT 'investigation_cases', record_id, batch_id, recency, has_own_key, status_code,
                         read_boolean(legal_hold) IS TRUE
        FROM raw_investigation_cases
    ) delivered
    WHERE has_own_key AND NOT is_blank(delivered.status)
), steps (feed, earlier, later) AS (
    VALUES ('transactions', ['authorized'], ['settled', 'declined']),
           ('transactions', ['settled'], ['reversed', 'refunded']),
           ('accounts', ['active'], ['dormant', 'frozen', 'closed']),
           ('accounts', ['dormant', 'frozen'], ['active', 'closed']),
           ('cards', ['active'], ['blocked', 'expired', 'closed']),
           ('cards', ['blocked'], ['active', 'closed']),
           ('merchants', ['active'], ['suspended', 'closed']),
           ('merchants', ['suspended'], ['active', 'closed']),
           ('disputes', ['open'], ['in_review']),
           ('disputes', ['in_review'], ['resolved', 'rejected', 'withdrawn']),
           ('investigation_cases', ['open', 'suspended'], ['in_progress']),
           ('investigation_cases', ['in_progress'], ['suspended', 'closed']),
           ('chargebacks', ['representment'], ['pre_arbitration']),
           ('chargebacks', ['pre_arbitration'], ['won', 'lost']),
           ('fraud_alerts', ['open'], ['escalated_to_case', 'dismissed']),
           ('fraud_alerts', ['dismissed'], ['open'])
)
SELECT feed, record_id, n.batch_id, o.status AS old_status, n.status AS new_status
FROM statuses o JOIN statuses n USING (feed, record_id)
WHERE o.recency = n.recency + 1 AND o.status <> n.status
  AND NOT (n.status = 'suspended' AND n.is_held) AND NOT (feed = 'chargebacks' AND n.status = 'reversed')
  AND NOT EXISTS (
      SELECT 1 FROM steps s
      WHERE s.feed = n.feed AND list_contains(earlier, o.status) AND list_contains(later, n.status)
  )
