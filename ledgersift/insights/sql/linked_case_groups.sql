WITH RECURSIVE spokes AS (
    SELECT case_id AS a, min(case_id) OVER (PARTITION BY transaction_id) AS b FROM silver_case_transactions
), links AS (
    SELECT a, b FROM spokes UNION SELECT b, a FROM spokes
), reached AS (
    SELECT case_id, case_id AS origin
    FROM silver_investigation_cases
    WHERE case_id NOT IN (SELECT a FROM links WHERE b < a)
    UNION
    SELECT b, origin FROM reached JOIN links ON a = case_id AND b > origin
), members AS (
    SELECT case_id, min(origin) AS group_id FROM reached GROUP BY ALL
)
SELECT case_id, group_id, group_cases, group_transactions
FROM members
JOIN (
    SELECT group_id, count(DISTINCT case_id) AS group_cases, count(DISTINCT transaction_id) AS group_transactions
    FROM members LEFT JOIN silver_case_transactions USING (case_id)
    GROUP BY ALL
) USING (group_id)
