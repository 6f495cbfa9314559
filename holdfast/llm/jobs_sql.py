"""Equivalent DuckDB queries for the corpus jobs that can be expressed in plain SQL."""

TOP_INNER_PRODUCTS_SQL = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x != 0)) > 0
), scored AS (
    SELECT query.vec_id AS query_id, other.vec_id,
           list_sum(list_transform(query.vector, lambda x, i: x * other.vector[i])) AS score
    FROM usable query
    JOIN usable other ON len(other.vector) = len(query.vector) AND other.vec_id != query.vec_id
    WHERE query.vec_id % 20 = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 20
"""
