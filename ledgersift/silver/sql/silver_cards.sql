SELECT card_id, account_id, card_type, pan, expiry, status
FROM raw_cards SEMI JOIN silver_accounts USING (account_id)
WHERE is_candidate AND (status = 'active' AND read_month(expiry) < DATE '2026-07-06') IS NOT TRUE
