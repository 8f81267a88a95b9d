SELECT *, dense_rank() OVER (ORDER BY batch_id DESC) AS recency,
       coalesce(case_id, '<NULL>') || '|' || coalesce(party_type, '<NULL>') || '|' || coalesce(party_id, '<NULL>')
           AS record_id,
       NOT is_blank(case_id) AND NOT is_blank(party_type) AND NOT is_blank(party_id)
           AND count(*) OVER (PARTITION BY batch_id, case_id, party_type, party_id) = 1 AS has_own_key,
       recency = 1 AND has_own_key AS is_candidate
FROM side_feeds
WHERE feed = 'case_parties'
