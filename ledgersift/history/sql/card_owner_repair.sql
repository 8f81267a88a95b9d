SELECT transaction_id, card_id, t.account_id AS old_account_id,
       CASE WHEN len(owners) = 1 THEN owners[1] ELSE t.account_id END AS account_id,
       CASE WHEN owners IS NULL THEN 'unknown_card' WHEN len(owners) > 1 THEN 'ambiguous_card'
            WHEN owners[1] = t.account_id THEN 'unchanged' ELSE 'corrected' END AS outcome
FROM raw_transactions t
LEFT JOIN (
    SELECT card_id, list(DISTINCT account_id) AS owners
    FROM raw_cards
    WHERE recency = 1 AND NOT is_blank(card_id) AND NOT is_blank(account_id)
    GROUP BY ALL
) USING (card_id)
WHERE recency = 1
