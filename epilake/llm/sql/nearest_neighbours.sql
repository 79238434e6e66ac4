-- The exact twenty largest inner products of every twentieth vector. The index approximates them in large tables.
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS embedding FROM embeddings
    WHERE len([1 FOR value IN embedding IF isfinite(value)]) = len(embedding)
      AND len([1 FOR value IN embedding IF value <> 0]) > 0
),
scored AS (
    SELECT asking.vec_id AS query_id, other.vec_id, list_dot_product(asking.embedding, other.embedding) AS score
    FROM usable AS asking JOIN usable AS other ON asking.vec_id <> other.vec_id
    WHERE asking.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 20
