SELECT *, dense_rank() OVER (ORDER BY batch_id DESC) AS recency,
       coalesce(case_id, '<NULL>') AS record_id,
       NOT is_blank(case_id) AND count(*) OVER (PARTITION BY batch_id, case_id) = 1 AS has_own_key,
       recency = 1 AND has_own_key AS is_candidate
FROM investigation_cases
