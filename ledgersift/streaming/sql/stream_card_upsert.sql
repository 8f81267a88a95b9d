SELECT card_id, account_id, card_type, expiry, status, read_timestamp(c.effective_at) AS effective_at, batch_id
FROM cards c
WHERE NOT is_blank(card_id)
QUALIFY row_number() OVER (
    PARTITION BY card_id
    ORDER BY read_timestamp(c.effective_at) DESC NULLS LAST, batch_id DESC, ingest_ts DESC, account_id DESC NULLS LAST,
             card_type DESC NULLS LAST, expiry DESC NULLS LAST, status DESC NULLS LAST
) = 1
