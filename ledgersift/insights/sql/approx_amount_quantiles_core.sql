-- The exact part of the report.
SELECT batch_id, upper(trim(currency, ' ')) AS currency, count(*) AS row_count
FROM card_transactions
WHERE read_decimal12(amount) IS NOT NULL
GROUP BY 1, 2
