SELECT read_timestamp(txn_ts)::DATE AS txn_date, upper(trim(currency, ' ')) AS currency,
       count(*) AS transaction_count, sum(read_decimal12(amount))::DECIMAL(28, 2) AS total_amount
FROM (SELECT * FROM raw_transactions QUALIFY batch_id = max(batch_id) OVER (PARTITION BY transaction_id))
WHERE has_own_key AND read_decimal12(amount) > 0 AND read_timestamp(txn_ts) <= TIMESTAMP '2026-07-06 23:59:59'
GROUP BY 1, 2
