WITH strings AS (
    SELECT case_id, regexp_replace(fullkey, '^\$\.|\[[0-9]+\]|"', '', 'g') AS field_path, value ->> '$' AS content
    FROM gold_investigation_context_core document, json_tree(to_json(document))
    WHERE type = 'VARCHAR' AND key NOT IN ('amount', 'score')
)
SELECT case_id, field_path, 'personal_data' AS leak_kind, count(*) AS hit_count
FROM strings WHERE has_personal_data(content) GROUP BY ALL
UNION ALL
SELECT case_id, field_path, 'identifier', count(*)
FROM strings WHERE regexp_matches(content, '(CUST|ACC|CARD|EMP|DEV|CTL)-[0-9]') GROUP BY ALL
