SELECT *, dense_rank() OVER (ORDER BY batch_id DESC) AS recency,
       coalesce(dispute_id, '<NULL>') AS record_id,
       NOT is_blank(dispute_id) AND count(*) OVER (PARTITION BY batch_id, dispute_id) = 1 AS has_own_key,
       recency = 1 AND has_own_key AS is_candidate
FROM disputes
