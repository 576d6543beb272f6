WITH RECURSIVE points AS (
    SELECT vec_id, 0 AS part, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS point
    FROM ({{llm/finite_embeddings}})
    WHERE len(embedding) = 64
),
seeds AS (
    SELECT 10 AS rounds_left, part, row_number() OVER (ORDER BY sha256('3:' || vec_id)) - 1 AS entry, point AS centre
    FROM points
    QUALIFY entry < 8
),
{{llm/lloyd_rounds}}
SELECT
    vec_id, entry::INTEGER AS cluster, distance,
    (sum(distance) OVER (PARTITION BY entry))::BIGINT AS cluster_inertia,
    (sum(distance) OVER ())::BIGINT AS inertia,
    sha256(array_to_string(centre, ',')) AS centroid_sha256
FROM nearest
