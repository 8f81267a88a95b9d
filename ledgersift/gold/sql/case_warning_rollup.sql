SELECT c.case_id, count(DISTINCT l.transaction_id) AS linked_transactions,
       count(DISTINCT l.transaction_id) - count(DISTINCT t.transaction_id) AS missing_transactions,
       CASE WHEN missing_transactions > 0 THEN 'partial' ELSE 'pass' END AS quality_status,
       CASE WHEN missing_transactions > 0 THEN ['missing_transaction'] ELSE [] END AS warning_flags
FROM silver_investigation_cases c
LEFT JOIN raw_case_transactions l ON l.case_id = c.case_id AND l.recency = 1 AND NOT is_blank(l.transaction_id)
LEFT JOIN silver_transactions t ON t.transaction_id = l.transaction_id
GROUP BY c.case_id
