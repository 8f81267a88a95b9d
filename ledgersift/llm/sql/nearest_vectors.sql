WITH quantized AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
)
SELECT query.vec_id AS query_id,
       (row_number() OVER (PARTITION BY query.vec_id ORDER BY list_dot_product(query.vector, other.vector) DESC, other.vec_id))::INTEGER AS rank,
       other.vec_id,
       list_dot_product(query.vector, other.vector)::BIGINT AS score
FROM quantized AS query JOIN quantized AS other ON query.vec_id != other.vec_id
WHERE query.vec_id % 50 = 0
QUALIFY rank <= 5
