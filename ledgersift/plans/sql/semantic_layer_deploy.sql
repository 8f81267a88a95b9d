SELECT CASE WHEN model LIKE '%consumer%' THEN 'consumer' ELSE 'metric' END AS kind, model AS source_name,
       row_count AS visible_rows, row_count AS stored_rows
FROM gold_build_all
UNION ALL
SELECT 'masked', feed, count(*), count(*)
FROM raw_deliveries
WHERE feed IN ('customers', 'employees', 'cards', 'transaction_devices', 'investigation_cases',
               'investigation_notes', 'customer_contact_logs')
GROUP BY feed
