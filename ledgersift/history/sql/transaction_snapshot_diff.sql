WITH batches AS (
    SELECT recency, batch_id, min(ingest_ts)::DATE AS loaded_on FROM raw_transactions GROUP BY ALL
), contents AS (
    SELECT recency, transaction_id, min(read_timestamp(txn_ts))::DATE AS first_day,
           list_sort(list(DISTINCT to_json(
               [account_id, card_id, merchant_id, channel, amount, currency, txn_ts, status])::VARCHAR)) AS content
    FROM raw_transactions
    WHERE NOT is_blank(transaction_id)
    GROUP BY ALL
), compared AS (
    SELECT coalesce(n.recency, o.recency - 1) AS recency,
           coalesce(n.transaction_id, o.transaction_id) AS transaction_id,
           CASE WHEN o.content IS NULL THEN 'inserted' WHEN n.content IS NULL THEN 'deleted' ELSE 'changed' END
               AS change_type,
           n.first_day
    FROM contents o FULL JOIN contents n ON n.transaction_id = o.transaction_id AND n.recency = o.recency - 1
    WHERE o.content IS DISTINCT FROM n.content
)
SELECT later.batch_id, transaction_id, change_type,
       (change_type = 'inserted' AND first_day < earlier.loaded_on) IS TRUE AS is_late
FROM compared c
JOIN batches later ON later.recency = c.recency
JOIN batches earlier ON earlier.recency = c.recency + 1
