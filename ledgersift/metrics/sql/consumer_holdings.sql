SELECT a.customer_id, count(DISTINCT account_id) AS account_count,
       count(DISTINCT account_id) FILTER (account_status = 'active') AS active_account_count,
       count(card_id) AS card_count, count(card_id) FILTER (card_status = 'active') AS active_card_count
FROM gold_dim_consumer_account a LEFT JOIN gold_dim_consumer_card USING (account_id)
GROUP BY ALL
