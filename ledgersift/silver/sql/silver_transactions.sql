SELECT transaction_id, account_id, card_id, merchant_id, lower(trim(channel, ' ')) AS channel,
       read_decimal12(t.amount) AS amount, upper(trim(currency, ' ')) AS currency,
       read_timestamp(t.txn_ts) AS txn_ts, lower(trim(status, ' ')) AS status
FROM raw_transactions t
SEMI JOIN silver_accounts USING (account_id)
SEMI JOIN silver_merchants USING (merchant_id)
ANTI JOIN (SELECT card_id FROM raw_cards WHERE recency = 1 AND lower(trim(status, ' ')) = 'closed') USING (card_id)
WHERE is_candidate
  AND read_decimal12(t.amount) > 0
  AND read_timestamp(t.txn_ts) <= TIMESTAMP '2026-07-06 23:59:59'
  AND (is_blank(card_id) OR card_id IN (SELECT card_id FROM silver_cards))
