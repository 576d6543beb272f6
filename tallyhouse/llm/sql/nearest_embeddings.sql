WITH components AS (
    SELECT vec_id, floor(256 * unnest(embedding)::DOUBLE)::BIGINT AS value, generate_subscripts(embedding, 1) AS place
    FROM embeddings
    WHERE list_bool_and(list_transform(embedding, lambda x: coalesce(isfinite(x), false)))
),
scores AS (
    SELECT asked.vec_id AS query_id, other.vec_id, sum(asked.value * other.value)::BIGINT AS score
    FROM components AS asked JOIN components AS other ON asked.place = other.place AND asked.vec_id <> other.vec_id
    WHERE asked.vec_id % 50 = 0
    GROUP BY ALL
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
